"""Merge batches of new, duplicate and corrected sales into a silver table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, isnull, struct, when

from lakeferry.shop import SALES, period_start
from lakeferry.sources.literals import literal
from lakeferry.sources.tables import read_table
from lakeferry.storage.lake import Lake
from lakeferry.storage.table import Table

# Rows loaded before this time form the initial load; later rows are merged incrementally.
MERGE_START_TIME = datetime(2024, 10, 1)

# The latest row per key sorts highest by these columns; all but the first are tie-breakers.
MERGE_ORDER_COLUMNS = [
    "loaded_at",
    "invoicedate",
    "quantity",
    "unitprice",
    "description",
    "customerid",
    "country",
]


def merge_sales(table: Table, incoming: DataFrame) -> None:
    """Upsert incoming rows, writing only those rows; an existing row is replaced only by a newer one."""
    table.merge(
        incoming.dropna(subset=SALES.primary_keys),
        SALES.primary_keys,
        MERGE_ORDER_COLUMNS,
    )


def get_changes_since(table: Table, version: int) -> DataFrame:
    """Return the current sales rows with their `outcome` since `version`: 'inserted', 'updated' or 'unchanged'."""
    keys = list(SALES.primary_keys)
    record = struct(*SALES.columns)
    baseline = table.read(version=version).select(*keys, record.alias("before"))
    outcome = (
        when(isnull("before"), "inserted")
        .when(record == col("before"), "unchanged")
        .otherwise("updated")
    )
    return (
        table.read()
        .join(baseline, keys, "left")
        .select(*SALES.columns, "loaded_at", outcome.alias("outcome"))
    )


def silver_transactions_merge(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Initialise a silver table from the earlier loads, then merge later loads in monthly batches.

    The first month is replayed at the end to simulate a retry; the replay is a no-op.
    """
    sales = read_table(spark, data_dir, SALES.entity)
    table = Lake(spark, lake_dir).table("silver/merged_transactions")
    loaded_at = col("loaded_at")
    if not table.exists():
        merge_sales(table, sales.filter(loaded_at < literal(MERGE_START_TIME)))

    incoming = sales.filter(loaded_at >= literal(MERGE_START_TIME))
    months = sorted(
        incoming.agg(
            collect_set(period_start("month", "loaded_at").cast("timestamp_ntz"))
        ).first()[0]
    )
    for month in months + months[:1]:
        next_month = (month + timedelta(days=31)).replace(day=1)
        merge_sales(
            table,
            incoming.filter(
                (loaded_at >= literal(month)) & (loaded_at < literal(next_month))
            ),
        )
    return get_changes_since(table, version=1)
