"""Build silver tables from bronze lines, typed by their contract and deduplicated by primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, to_date, trim

from lakeferry.contracts import Contract
from lakeferry.functions.json_values import json_string
from lakeferry.operators.conform import FieldReaders, split_by_contract
from lakeferry.operators.latest import get_latest_records
from lakeferry.shop import CUSTOMERS, SALES, filter_by_prefix
from lakeferry.sources.tables import read_table
from lakeferry.storage.bronze import line_origin
from lakeferry.storage.lake import Lake

PARTITION_DATE = "partition_date"


def build_silver(
    lines: DataFrame,
    lake: Lake,
    contract: Contract,
    readers: FieldReaders | None = None,
) -> DataFrame:
    """Store the latest valid bronze line per key, and quarantine lines that fail contract validation.

    `versions` counts the valid lines per key. If the contract has an event time, the table is partitioned by its date.
    """
    # Alias these columns to avoid collisions with contract fields named line or line_no.
    entity_lines = filter_by_prefix(lines, contract).select(
        line_origin(lines).alias("_landed"), col("line").alias("_line")
    )
    accepted, rejected = split_by_contract(entity_lines, "_line", contract, readers)
    lake.table(f"quarantine/{contract.entity}_lines").replace(
        rejected.selectExpr("_landed.*", "_line AS line", "reason", "field_name")
    )
    latest_records = get_latest_records(
        accepted, contract.primary_keys, ["_landed"], count_as="versions"
    )
    name = f"silver/{contract.entity}"
    silver = latest_records.select(*contract.columns, "versions")
    if contract.event_time is None:
        return lake.store(name, silver)
    return lake.store(
        name,
        silver.select("*", to_date(contract.event_time).alias(PARTITION_DATE)),
        PARTITION_DATE,
    )


def silver_transactions(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    contract: Contract = SALES,
) -> DataFrame:
    """Build the silver sales table from bronze lines, partitioned by invoice date."""
    lines = read_table(spark, data_dir, "bronze_lines")
    return build_silver(lines, Lake(spark, lake_dir), contract).drop(PARTITION_DATE)


def silver_customers(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    contract: Contract = CUSTOMERS,
) -> DataFrame:
    """Build the silver customer table from bronze CRM lines; ids are trimmed and must be non-empty."""
    readers = {"customer_id": lambda value: nullif(trim(json_string(value)), lit(""))}
    return build_silver(
        read_table(spark, data_dir, "bronze_lines"),
        Lake(spark, lake_dir),
        contract,
        readers,
    )
