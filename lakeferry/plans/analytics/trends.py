"""Sales trends by country. Window functions run on daily or monthly aggregates rather than individual lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lead,
    least,
    to_date,
    unix_date,
    when,
    xxhash64,
    year,
)

from lakeferry.shop import SALES, money_sum, period_start, get_priced_lines
from lakeferry.sources.tables import read_table
from lakeferry.storage.lake import Lake

ACTIVE_DAYS = 28

# HyperLogLog with 2^15 registers: 0.6% standard error and at most 32 kB per sketch.
_SKETCH_BITS = 15


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue per country, with prior-month, prior-year, YoY growth and year-to-date values."""
    monthly = get_priced_lines(sales).groupBy(
        "country", period_start("month").alias("month_start")
    )
    month_window = Window.partitionBy("country").orderBy(
        expr("year(month_start) * 12 + month(month_start)")
    )
    ytd_window = Window.partitionBy("country", year("month_start")).orderBy(
        "month_start"
    )
    yoy_growth = expr(
        "if(previous_year > 0, double(revenue - previous_year) / previous_year, NULL)"
    )
    return (
        monthly.agg(money_sum("amount").alias("revenue"))
        .withColumn(
            "previous_month", F.sum("revenue").over(month_window.rangeBetween(-1, -1))
        )
        .withColumn(
            "previous_year", F.sum("revenue").over(month_window.rangeBetween(-12, -12))
        )
        .withColumn("year_growth", yoy_growth)
        .withColumn("year_to_date", F.sum("revenue").over(ytd_window))
    )


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's monthly revenue with the previous month and the same month a year earlier."""
    return monthly_growth(read_table(spark, data_dir, SALES.entity))


def trailing_sales(sales: DataFrame) -> DataFrame:
    """Compute daily, 7-day and 28-day revenue and exact 28-day distinct customers per country and sale date.

    Each purchase opens an activity interval that ends at the customer's next purchase or after 28 days,
    whichever comes first. A running sum of interval starts (+1) and ends (-1) gives the distinct count
    without exploding each sale into 28 windows.
    """
    customer_days = (
        get_priced_lines(sales)
        .groupBy("country", "customerid", "sale_date")
        .agg(F.sum("amount").alias("amount"))
    )
    next_sale_date = lead("sale_date").over(
        Window.partitionBy("country", "customerid").orderBy("sale_date")
    )
    daily = (
        customer_days.withColumn(
            "until", least(next_sale_date, date_add("sale_date", ACTIVE_DAYS))
        )
        .withColumn("known", expr("int(customerid IS NOT NULL)"))
        .selectExpr(
            "country",
            "stack(2, sale_date, known, amount, until, -known, NULL) AS (day, change, amount)",
        )
        .groupBy("country", "day")
        .agg(
            F.sum("change").alias("change"),
            money_sum("amount").alias("revenue"),
            expr("count(amount) > 0 AS sold"),
        )
    )
    day_window = Window.partitionBy("country").orderBy(unix_date("day"))
    trailing = daily.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(day_window.rangeBetween(-6, 0)),
            "revenue_28d": F.sum("revenue").over(
                day_window.rangeBetween(1 - ACTIVE_DAYS, 0)
            ),
            "customers_28d": F.sum("change").over(day_window),
        }
    )
    return (
        trailing.filter("sold")
        .drop("sold", "change")
        .withColumnRenamed("day", "sale_date")
    )


def rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's rolling revenue and active customers for trend charts."""
    return trailing_sales(read_table(spark, data_dir, SALES.entity))


def daily_sketches(sales: DataFrame) -> DataFrame:
    """Compute exact line counts and mergeable HLL sketches of customers and invoices per day and country."""

    def build_sketch(column: str) -> Column:
        # Hash values first because hll_sketch_agg ignores empty strings.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS)

    dated_sales = sales.filter("invoicedate IS NOT NULL").withColumn(
        "sale_date", to_date("invoicedate")
    )
    invoices = dated_sales.groupBy(
        "sale_date", "country", "customerid", "invoiceno"
    ).count()
    return invoices.groupBy("sale_date", "country").agg(
        F.sum("count").alias("lines"),
        build_sketch("customerid").alias("customers"),
        build_sketch("invoiceno").alias("invoices"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily, monthly and all-time distinct counts by merging the output of `daily_sketches`."""
    periods = "stack(3, 'day', sale_date, 'month', trunc(sale_date, 'month'), 'all', NULL) AS (grain, period_start)"
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("customers", "invoices")
    )
    by_period = sketches.selectExpr("*", periods).groupBy(
        "grain", "period_start", "country"
    )
    return by_period.agg(F.sum("lines").alias("line_count"), *estimates)


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate distinct customers and invoices per country."""
    sketches = daily_sketches(read_table(spark, data_dir, SALES.entity))
    return estimate_distinct_counts(
        Lake(spark, lake_dir).store("gold/daily_sketches", sketches)
    )
