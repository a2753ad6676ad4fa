"""Upsert CRM file drops into the current customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnull, struct, when

from lakeferry.functions.json_values import json_string
from lakeferry.operators.conform import with_contract_fields
from lakeferry.operators.latest import get_latest_records
from lakeferry.operators.reuse import cached
from lakeferry.shop import CUSTOMER_ATTRIBUTES, CUSTOMERS, get_current_customers
from lakeferry.sources.json_files import array_elements, json_refusals, open_arrays
from lakeferry.sources.tables import read_table
from lakeferry.storage.lake import Lake

CURRENT_CUSTOMERS = "silver/current_customers"


def merge_customers(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming records, replacing entire rows; `outcome` is 'inserted', 'updated', 'unchanged' or 'kept'."""
    attributes = struct(*CUSTOMER_ATTRIBUTES)
    old = existing.select("customer_id", attributes.alias("old"))
    new = incoming.select("customer_id", attributes.alias("new"))
    outcome = (
        when(isnull("new"), "kept")
        .when(isnull("old"), "inserted")
        .when(expr("old = new"), "unchanged")
        .otherwise("updated")
    )
    merged = old.join(new, "customer_id", "full").withColumn(
        "row", coalesce("new", "old")
    )
    return merged.select("customer_id", "row.*", outcome.alias("outcome"))


def apply_file_drop(files: DataFrame, lake: Lake) -> DataFrame:
    """Upsert the latest record per id from a JSON file drop into the current customers; quarantine invalid input."""
    with cached(open_arrays(files, CUSTOMERS.primary_keys)) as parsed_files:
        objects = array_elements(parsed_files).filter("key IS NOT NULL")
        has_id = json_string(col("key.customer_id")).isNotNull()
        missing_id_rows = objects.filter(~has_id).selectExpr(
            "file_path", "element_no", "'keyless'", "text"
        )
        lake.table("quarantine/crm_drop").replace(
            json_refusals(parsed_files).union(missing_id_rows)
        )

        # Each file is parsed by a single task; rebalance to parallelise type conversion of a large file's records.
        records = with_contract_fields(
            objects.filter(has_id).drop("key").hint("rebalance"), col("text"), CUSTOMERS
        )
        order_by = ["modified_at", "file_path", "element_no"]
        incoming = get_latest_records(
            records.select(*CUSTOMERS.columns, *order_by),
            CUSTOMERS.primary_keys,
            order_by,
        )
        return lake.store(
            CURRENT_CUSTOMERS, merge_customers(lake.read(CURRENT_CUSTOMERS), incoming)
        )


def crm_file_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the latest CRM file drop into the current customer table, initialising it from CRM exports if missing."""
    lake = Lake(spark, lake_dir)
    table = lake.table(CURRENT_CUSTOMERS)
    if not table.exists():
        table.replace(
            get_current_customers(
                read_table(spark, data_dir, CUSTOMERS.entity), CUSTOMER_ATTRIBUTES
            )
        )
    return apply_file_drop(read_table(spark, data_dir, "crm_files"), lake)
