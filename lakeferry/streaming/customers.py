"""Streaming jobs for CRM data: customer upserts, sales enrichment and file ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    md5,
    pmod,
    when,
    xxhash64,
)

from lakeferry.functions.json_values import (
    is_json_object,
    json_identifier,
    json_string,
    get_json_field,
    variant_struct_schema,
    with_parsed_json,
    with_json_fields,
)
from lakeferry.functions.paths import date_partition_path
from lakeferry.functions.text import try_decode_utf8
from lakeferry.operators.conform import with_contract_fields
from lakeferry.operators.reuse import materialize
from lakeferry.shop import (
    BUYER_ATTRIBUTES,
    CUSTOMER_ATTRIBUTES,
    CUSTOMERS,
    SALES,
    get_current_customers,
    filter_by_topic,
)
from lakeferry.sources.json_files import array_elements, file_ledger, open_arrays
from lakeferry.sources.tables import read_table, stream_table
from lakeferry.storage.lake import Lake
from lakeferry.streaming.replay import NO_SPLIT, Parts, replay
from lakeferry.streaming.runner import Writers, is_new_batch

LIVE_CUSTOMERS = "silver/live_customers"
QUARANTINED_CUSTOMER_MESSAGES = "quarantine/customer_messages"
ENRICHED_SALES = "silver/enriched_sales"
FILE_LEDGER = "audit/crm_file_ledger"


def parse_customer_changes(messages_df: DataFrame) -> DataFrame:
    """Parse CRM messages into change records.

    Adds `customer_id` from the message key, typed attributes, a `deleted` flag and a `reason` for invalid messages.
    """
    keyed_df = with_parsed_json(
        messages_df,
        "key",
        try_decode_utf8(col("msg_key")),
        variant_struct_schema(CUSTOMERS.primary_keys),
    )
    customer_id = json_string(col("key.customer_id"))
    is_malformed = isnotnull("msg_value") & ~is_json_object()
    return with_contract_fields(
        keyed_df, try_decode_utf8(col("msg_value")), CUSTOMERS
    ).select(
        *messages_df.columns,
        customer_id.alias("customer_id"),
        *CUSTOMER_ATTRIBUTES,
        isnull("msg_value").alias("deleted"),
        when(customer_id.isNull(), "bad_key")
        .when(is_malformed, "not_object")
        .alias("reason"),
    )


def upsert_customers(
    messages_df: DataFrame, lake: Lake, splitter: Parts = NO_SPLIT
) -> Writers:
    """Return writers that upsert CRM messages into the customer table and quarantine invalid ones.

    Deletes are kept as tombstone rows marked `deleted`, so an older message can't restore the customer.
    """
    table = lake.table(LIVE_CUSTOMERS)
    quarantine = lake.table(QUARANTINED_CUSTOMER_MESSAGES)
    order_cols = ["msg_offset", "partition_id"]

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        if is_new_batch(quarantine, batch_no):
            quarantine.append(
                batch_df.filter("reason IS NOT NULL").select(
                    *messages_df.columns, "reason"
                ),
                batch_no=batch_no,
            )
        if is_new_batch(table, batch_no):
            valid_df = batch_df.filter("reason IS NULL").select(
                *CUSTOMERS.columns, *order_cols, "deleted"
            )
            table.merge(valid_df, ["customer_id"], order_cols, batch_no=batch_no)

    return [
        splitter.writer(
            parse_customer_changes(messages_df),
            lake.checkpoint(LIVE_CUSTOMERS),
            upsert_batch,
        )
    ]


def stream_customer_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the CRM topic into the customer table and return the non-deleted customers."""
    lake, splitter = Lake(spark, lake_dir), Parts(3)
    splitter.replay(
        upsert_customers(
            filter_by_topic(stream_table(spark, data_dir, "topic_messages"), CUSTOMERS),
            lake,
            splitter,
        )
    )
    return (
        lake.read(LIVE_CUSTOMERS)
        .filter("NOT deleted")
        .select(*CUSTOMERS.columns, "msg_offset")
    )


def enrich_with_customers(messages_df: DataFrame, crm_df: DataFrame) -> DataFrame:
    """Left join sales messages to each buyer's latest CRM record, dropping messages that aren't JSON objects."""
    # Materialize the lookup once to avoid recomputing it in every micro-batch.
    customers_df = materialize(get_current_customers(crm_df, BUYER_ATTRIBUTES))
    parsed_df = with_json_fields(
        messages_df,
        try_decode_utf8(col("msg_value")),
        [*SALES.primary_keys, "customerid"],
    )
    sales_df = parsed_df.filter(is_json_object()).select(
        "partition_id",
        "msg_offset",
        *(json_string(get_json_field(name)).alias(name) for name in SALES.primary_keys),
        json_identifier(get_json_field("customerid")).alias("customerid"),
    )
    enriched_df = sales_df.join(customers_df, expr("customerid = customer_id"), "left")
    return enriched_df.selectExpr(
        *sales_df.columns, "customer_id IS NOT NULL AS in_crm", *BUYER_ATTRIBUTES
    )


def stream_sales_enrichment(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the sales topic into an enriched table with exactly-once semantics and return the table."""
    lake = Lake(spark, lake_dir)
    sales_df = filter_by_topic(stream_table(spark, data_dir, "topic_messages"), SALES)
    replay(
        [
            lake.append_stream(
                ENRICHED_SALES,
                enrich_with_customers(
                    sales_df, read_table(spark, data_dir, CUSTOMERS.entity)
                ),
            )
        ]
    )
    return lake.read(ENRICHED_SALES)


def split_files_into_objects(parsed_files_df: DataFrame, flush_count: int) -> DataFrame:
    """Split each file into objects of up to `flush_count` records.

    Objects are partitioned by arrival date and named with a hash of the source file path.
    """
    chunk_index = expr(f"element_no div {flush_count}")
    object_name = format_string("%s-%06d.jsonl", md5("file_path"), chunk_index)
    object_path = concat(
        lit(CUSTOMERS.prefix), date_partition_path("modified_at"), object_name
    ).alias("object_path")
    sorted_lines = expr(
        "sort_array(collect_list(struct(element_no, text))).text AS lines"
    )
    return (
        array_elements(parsed_files_df)
        .filter("key IS NOT NULL")
        .groupBy(object_path)
        .agg(sorted_lines)
    )


def ingest_new_files(
    files_df: DataFrame,
    lake: Lake,
    splitter: Parts = NO_SPLIT,
    flush_count: int = CUSTOMERS.flush_count,
) -> Writers:
    """Return writers that write each new file's records to bronze, then record the file in the ledger."""
    ledger = lake.table(FILE_LEDGER)

    def ingest_batch(batch_df: DataFrame, batch_no: int) -> None:
        if is_new_batch(ledger, batch_no):
            lake.bronze.put(
                CUSTOMERS.prefix, split_files_into_objects(batch_df, flush_count)
            ).count()
            ledger.append(file_ledger(batch_df, "customer_id"), batch_no=batch_no)

    return [
        splitter.writer(
            open_arrays(files_df, CUSTOMERS.primary_keys),
            lake.checkpoint(FILE_LEDGER),
            ingest_batch,
        )
    ]


def stream_file_arrivals(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest each arriving CRM file exactly once, even across restarts, and return the ledger."""
    lake = Lake(spark, lake_dir)
    splitter = Parts(
        3, lambda _, num_splits: pmod(xxhash64("file_path"), lit(num_splits))
    )
    splitter.replay(
        ingest_new_files(stream_table(spark, data_dir, "crm_files"), lake, splitter)
    )
    return lake.read(FILE_LEDGER)
