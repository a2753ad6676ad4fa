"""Erase deleted customers from bronze, rewriting only the objects that reference them.

Only current bronze objects are covered. Topics, previously built tables and superseded folders retain the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_replace,
    trim,
    when,
)

from lakeferry.errors import CommitError
from lakeferry.functions.json_text import nullify_json_field
from lakeferry.functions.json_values import (
    JSON_FIELDS_COLUMN,
    is_json_object,
    json_identifier,
    get_json_field,
    with_json_fields,
)
from lakeferry.functions.text import try_decode_utf8
from lakeferry.operators.latest import get_latest_records
from lakeferry.operators.reuse import materialize, materialize_partitioned
from lakeferry.plans.bronze.rewrite import copy_objects
from lakeferry.shop import CUSTOMERS, SALES, filter_by_topic
from lakeferry.sources.tables import read_table
from lakeferry.sources.text_files import with_line_numbers
from lakeferry.storage.lake import Lake

UNREADABLE_LINES_PATH = "audit/unreadable_lines"


def customer_id(value: Column) -> Column:
    """Normalize a JSON string or integer to a customer ID, or null if it is not a valid ID.

    Strips padding and the trailing '.0' that spreadsheets add.
    """
    return nullif(regexp_replace(trim(json_identifier(value)), r"\.0\z", ""), lit(""))


def find_deleted_customers(messages: DataFrame) -> DataFrame:
    """Return each `customer` whose latest CRM message is a tombstone."""
    parsed = with_json_fields(
        filter_by_topic(messages, CUSTOMERS),
        try_decode_utf8(col("msg_key")),
        ["customer_id"],
    )
    order_by = ["msg_offset", "partition_id"]
    changes = parsed.select(
        customer_id(get_json_field("customer_id")).alias("customer"),
        *order_by,
        isnull("msg_value").alias("deleted"),
    )
    return (
        get_latest_records(
            changes.filter("customer IS NOT NULL"), ["customer"], order_by
        )
        .filter("deleted")
        .select("customer")
    )


def erase_customers(lake: Lake, customers: DataFrame) -> DataFrame:
    """Delete the given customers' CRM lines and set the customer ID in their sales lines to null.

    Bronze is then read back, and CommitError is raised if any line still references an erased customer.
    Unparseable lines can't be verified, so they are recorded for review. Rerun to finish an interrupted erasure.

    Returns the `removed`, `detached`, `lines_after` and `unreadable` line counts per object.
    """
    customers = materialize(
        customers.select("customer", lit(True).alias("erased")).distinct()
    )
    path = col("object_path")
    is_crm = path.startswith(CUSTOMERS.prefix)
    is_sale = path.startswith(SALES.prefix)
    counts_before = _count_lines(
        _with_customer(lake.bronze.lines().filter(is_crm | is_sale)),
        customers,
        "object_path",
    )
    affected = materialize(counts_before.filter("erased_lines > 0"))
    crm_line_count, sales_line_count = affected.agg(
        _sum_if(is_crm, "line_count"), _sum_if(is_sale, "line_count")
    ).first()

    if crm_line_count or sales_line_count:
        lines = _with_customer(lake.bronze.numbered_lines(objects=affected)).join(
            customers, "customer", "left"
        )
        flagged = lines.select(
            "object_path", "origin", "line", is_crm.alias("crm"), "erased"
        )
        flagged = materialize_partitioned(flagged, "crm", "erased")
        for contract, dataset_lines, line_count, replacement in (
            (CUSTOMERS, flagged.filter("crm"), crm_line_count, lit(None)),
            (
                SALES,
                flagged.filter("NOT crm"),
                sales_line_count,
                nullify_json_field("line", "customerid"),
            ),
        ):
            if line_count:
                redacted = dataset_lines.filter("erased IS NULL").union(
                    dataset_lines.filter("erased").withColumn("line", replacement)
                )
                lake.bronze.replace_objects(contract.prefix, redacted, line_count)

    stored_lines = with_line_numbers(
        lake.bronze.lines(), "readable", "customer", prepare=_with_customer
    )
    # Keep line numbers only for unparseable lines, so they stay separate while the rest aggregate per object.
    stored_lines = stored_lines.withColumn(
        "line_no", when(~col("readable"), col("line_no"))
    )
    counts_after = materialize(
        _count_lines(stored_lines, customers, "object_path", "readable", "line_no")
    )
    if not counts_after.filter("erased_lines > 0").isEmpty():
        raise CommitError(
            "some lines still name an erased customer; run the erasure again"
        )
    lake.store(
        UNREADABLE_LINES_PATH,
        counts_after.filter("NOT readable").select("object_path", "line_no"),
    )

    return (
        counts_after.unionByName(
            affected.select("object_path", "erased_lines"), allowMissingColumns=True
        )
        .groupBy("object_path")
        .agg(
            _sum_if(is_crm, "erased_lines").alias("removed"),
            _sum_if(is_sale, "erased_lines").alias("detached"),
            _sum_if(isnotnull("readable"), "line_count").alias("lines_after"),
            _sum_if(~col("readable"), "line_count").alias("unreadable"),
        )
    )


def customer_erasure(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Erase customers deleted in the CRM. A new lake is first seeded with the legacy loader's objects."""
    lake = Lake(spark, lake_dir)
    if not lake.bronze.exists():
        copy_objects(read_table(spark, data_dir, "bronze_lines"), lake)
    return erase_customers(
        lake, find_deleted_customers(read_table(spark, data_dir, "topic_messages"))
    )


def _with_customer(lines: DataFrame) -> DataFrame:
    """Add `readable` (whether the line parses as a JSON object) and `customer` (the ID in a CRM or sales line)."""
    path = col("object_path")
    raw_id = when(
        path.startswith(CUSTOMERS.prefix), get_json_field("customer_id")
    ).when(path.startswith(SALES.prefix), get_json_field("customerid"))
    parsed = with_json_fields(lines, col("line"), ["customer_id", "customerid"])
    return parsed.withColumns(
        {"readable": is_json_object(), "customer": customer_id(raw_id)}
    ).drop(JSON_FIELDS_COLUMN)


def _count_lines(lines: DataFrame, customers: DataFrame, *group_keys: str) -> DataFrame:
    """Count all lines (`line_count`) and those referencing one of `customers` (`erased_lines`) per group."""
    # Aggregate before the join to avoid skew: a hot or null customer key becomes one row per group.
    counts = (
        lines.groupBy(*group_keys, "customer")
        .count()
        .join(customers, "customer", "left")
    )
    return counts.groupBy(*group_keys).agg(
        F.sum("count").alias("line_count"),
        _sum_if(col("erased"), "count").alias("erased_lines"),
    )


def _sum_if(condition: Column, column: str) -> Column:
    return coalesce(F.sum(when(condition, col(column))), lit(0))
