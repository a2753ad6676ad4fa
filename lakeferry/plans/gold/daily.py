"""Gold tables of sales by day and country."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, struct

from lakeferry.operators.conform import split_by_contract
from lakeferry.operators.latest import get_latest_records
from lakeferry.shop import (
    SALES,
    money_sum,
    filter_by_topic,
    period_start,
    get_priced_lines,
)
from lakeferry.sources.literals import literal, is_on_days
from lakeferry.sources.tables import read_table
from lakeferry.storage.lake import Lake
from lakeferry.storage.table import Table

# The initial build of the daily revenue table uses rows loaded before this time.
INITIAL_BUILD_CUTOFF = datetime(2024, 12, 1)

_DAILY_GROUP_KEYS = ["sale_date", "country"]


def aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate lines, invoices, customers, net units, revenue and `returned` value by day and country."""
    # Pre-aggregate by invoice, because the two distinct counts make Spark expand every input row.
    invoices = (
        get_priced_lines(sales)
        .groupBy(*_DAILY_GROUP_KEYS, "invoiceno", "customerid")
        .agg(
            expr("count(*) AS lines"),
            expr("sum(quantity) AS units"),
            expr("sum(amount) AS amount"),
            expr("-sum(amount) FILTER (WHERE quantity < 0) AS returned"),
        )
    )
    return invoices.groupBy(*_DAILY_GROUP_KEYS).agg(
        expr("sum(lines) AS line_count"),
        expr("count(DISTINCT invoiceno) AS invoices"),
        expr("count(DISTINCT customerid) AS customers"),
        expr("sum(units) AS net_units"),
        money_sum("amount").alias("revenue"),
        money_sum("returned").alias("returned"),
    )


def gold_daily_sales(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the gold daily sales table used by dashboards."""
    return Lake(spark, lake_dir).store(
        "gold/daily_sales",
        aggregate_daily_sales(read_table(spark, data_dir, SALES.entity)),
    )


def compute_revenue_for_days(sales: DataFrame, days: list[date]) -> DataFrame:
    """Compute daily revenue for `days`. The date ranges are pushed down so the scan skips all other days."""
    revenue = aggregate_daily_sales(sales.filter(is_on_days("invoicedate", days)))
    return revenue.select(*_DAILY_GROUP_KEYS, "line_count", "customers", "revenue")


def refresh_daily_revenue(table: Table, sales: DataFrame) -> list[date]:
    """Incrementally refresh a daily revenue table and return the days that were replaced.

    The table stores a load-time high watermark. Distinct customer counts are not additive, so each
    day with new rows since the watermark is fully recomputed. Other days are neither read nor written.
    """
    watermark = table.notes().get("loaded_before", datetime.min.isoformat())
    new_sales = get_priced_lines(sales).filter(
        col("loaded_at") >= literal(datetime.fromisoformat(watermark))
    )
    affected_days, max_loaded_at = new_sales.agg(
        collect_set("sale_date"), F.max("loaded_at")
    ).first()
    if affected_days:
        watermark = (max_loaded_at + timedelta(microseconds=1)).isoformat()
    if affected_days or not table.exists():
        revenue = compute_revenue_for_days(sales, affected_days).withColumn(
            "refresh_no", lit(table.version())
        )
        table.merge(revenue, _DAILY_GROUP_KEYS, ["refresh_no"], loaded_before=watermark)
    return affected_days


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the initial daily revenue table if needed, then incrementally refresh it with later loads.

    Returns the table with `lines_before` (the line count before the refresh) and `refreshed` (whether
    the day was recomputed).
    """
    sales = read_table(spark, data_dir, SALES.entity)
    table = Lake(spark, lake_dir).table("gold/daily_revenue")
    if not table.exists():
        refresh_daily_revenue(
            table, sales.filter(col("loaded_at") < literal(INITIAL_BUILD_CUTOFF))
        )
    join_key = struct(*_DAILY_GROUP_KEYS)
    counts_before = table.read().select(
        join_key.alias("key"), col("line_count").alias("lines_before")
    )
    refresh_no = table.version()
    refresh_daily_revenue(table, sales)
    joined = (
        table.read()
        .withColumn("key", join_key)
        .join(counts_before, "key", "left")
        .fillna({"lines_before": 0})
    )
    return joined.withColumn("refreshed", col("refresh_no") == refresh_no).drop(
        "key", "refresh_no"
    )


def run_all_layers(messages: DataFrame, lake: Lake) -> DataFrame:
    """Process the sales topic through bronze, silver and gold, building each from the previous stored layer.

    Each layer is overwritten in a single commit, so the job is safe to rerun after a failure at any point.
    """
    bronze = lake.store("bronze/sales_messages", filter_by_topic(messages, SALES))

    accepted, rejected = split_by_contract(bronze, "msg_value", SALES)
    lake.table("quarantine/sales_messages").replace(rejected)
    order_by = ["msg_offset", "partition_id"]
    deduplicated = get_latest_records(
        accepted.select(*SALES.columns, *order_by), SALES.primary_keys, order_by
    )
    silver = lake.store(
        "silver/topic_sales",
        deduplicated.withColumn("sale_month", period_start("month")),
        "sale_month",
    )

    return lake.store(
        "gold/topic_daily_sales",
        aggregate_daily_sales(silver).drop("customers", "returned"),
    )


def topic_to_gold(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the bronze, silver and gold layers in one job and return the gold table."""
    return run_all_layers(
        read_table(spark, data_dir, "topic_messages"), Lake(spark, lake_dir)
    )
