"""Source table checks for referential integrity, load volume and watermark coverage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    regexp_replace,
    sort_array,
    timestamp_micros,
    to_date,
    trim,
    weekday,
    when,
)

from lakeferry.functions.text import to_epoch_micros
from lakeferry.operators.reuse import materialize
from lakeferry.operators.running import with_preceding_max
from lakeferry.shop import CUSTOMERS, SALES
from lakeferry.sources.literals import literal
from lakeferry.sources.tables import read_table

BASELINE_WEEKS = 8


def find_unknown_customers(sales: DataFrame, crm: DataFrame) -> DataFrame:
    """Find customer ids absent from all CRM exports; `repaired_id` is the CRM match after removing padding and '.0'."""
    crm_ids = crm.select("customer_id").distinct()
    sales_by_customer = sales.filter("customerid IS NOT NULL").groupBy("customerid")
    customer_stats = sales_by_customer.agg(
        expr("count(*) AS line_count"),
        expr("min(invoicedate) AS first_seen"),
        expr("max(invoicedate) AS last_seen"),
    )
    unmatched = customer_stats.join(
        crm_ids.withColumnRenamed("customer_id", "customerid"),
        "customerid",
        "left_anti",
    )
    candidate_ids = crm_ids.filter("customer_id != ''").withColumnRenamed(
        "customer_id", "repaired_id"
    )
    return unmatched.join(
        candidate_ids,
        regexp_replace(trim("customerid"), r"\.0\z", "") == col("repaired_id"),
        "left",
    )


def customer_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customer ids in the sales table that are missing from the CRM."""
    return find_unknown_customers(
        read_table(spark, data_dir, SALES.entity),
        read_table(spark, data_dir, CUSTOMERS.entity),
    )


def detect_volume_anomalies(df: DataFrame) -> DataFrame:
    """Classify each load date's row count against the median for that weekday over the previous eight weeks."""
    daily_counts = materialize(
        df.groupBy(to_date("loaded_at").alias("load_date")).count()
    )
    date_range = daily_counts.agg(
        expr("sequence(min(load_date), max(load_date)) AS days")
    )
    calendar = date_range.select(explode("days").alias("load_date")).join(
        daily_counts, "load_date", "left"
    )
    baseline_window = (
        Window.partitionBy(weekday("load_date"))
        .orderBy("load_date")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    mid_index = BASELINE_WEEKS // 2
    baseline = f"if(size(earlier) = {BASELINE_WEEKS}, (earlier[{mid_index - 1}] + earlier[{mid_index}]) / 2, NULL)"
    status = (
        when(isnull("baseline"), "unknown")
        .when(expr("row_count < baseline / 2"), "low")
        .when(expr("row_count > baseline * 2"), "high")
        .otherwise("normal")
    )
    return (
        calendar.selectExpr("load_date", "coalesce(count, 0) AS row_count")
        .withColumn(
            "earlier", sort_array(collect_list("row_count").over(baseline_window))
        )
        .selectExpr("load_date", "row_count", f"{baseline} AS baseline")
        .withColumn("status", status)
    )


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag load dates with unusually low or high sales row counts."""
    return detect_volume_anomalies(read_table(spark, data_dir, SALES.entity))


def count_missed_by_watermark(
    df: DataFrame, column: str, initial_watermark: datetime, poll_seconds: int
) -> DataFrame:
    """Count the rows extracted and missed per load date when regularly polling for values strictly above a watermark."""
    loaded_micros = to_epoch_micros("loaded_at")
    # A row becomes visible to the first poll at or after its load time.
    poll_at = timestamp_micros(
        loaded_micros + pmod(-loaded_micros, lit(poll_seconds * 1_000_000))
    ).alias("poll_at")
    poll_counts = materialize(
        df.groupBy(poll_at, to_date("loaded_at").alias("load_date"), column).count()
    )
    polls = poll_counts.groupBy("poll_at").agg(F.max(column).alias("mark"))
    watermarks = with_preceding_max(
        polls, {"mark": col("mark")}, [], to_date("poll_at"), ["poll_at"]
    )
    watermarks = materialize(
        watermarks.withColumn("mark", greatest("mark", literal(initial_watermark)))
    )
    outcomes = {
        "rows_loaded": "true",
        "extracted": f"{column} > mark",
        "missed_null": f"{column} IS NULL",
        "missed_tie": f"{column} = mark",
        "missed_late": f"{column} < mark",
    }
    counts = (
        expr(f"sum(if({condition}, count, 0)) AS {name}")
        for name, condition in outcomes.items()
    )
    return poll_counts.join(watermarks, "poll_at").groupBy("load_date").agg(*counts)


def watermark_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit how many sales rows are missed with the contract's watermark and poll interval."""
    watermark = SALES.watermark
    sales = read_table(spark, data_dir, SALES.entity)
    return count_missed_by_watermark(
        sales, watermark.column, watermark.parse(watermark.initial), SALES.flush_seconds
    )
