"""Customer and product dimensions, derived from the sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, lead, to_date

from lakeferry.operators.latest import get_latest_records
from lakeferry.shop import SALES, line_amount, money_sum
from lakeferry.sources.tables import read_table
from lakeferry.storage.lake import Lake


def build_customer_dimension(sales: DataFrame) -> DataFrame:
    """Aggregate sales by customer: latest known country, first and last sale, invoice and line counts, and revenue."""
    # Aggregating strings forces a sort-based aggregate, so pre-aggregate with the string columns as grouping keys.
    invoices = (
        sales.filter("customerid IS NOT NULL AND invoicedate IS NOT NULL")
        .groupBy("customerid", "invoiceno", "country")
        .agg(
            expr("min(invoicedate) AS first"),
            expr("max(invoicedate) AS last"),
            expr("count(*) AS lines"),
            F.sum(line_amount()).alias("amount"),
        )
    )
    return invoices.groupBy("customerid").agg(
        expr(
            "max(if(country IS NULL, NULL, struct(last, country))).country AS country"
        ),
        expr("min(first) AS first_seen"),
        expr("max(last) AS last_seen"),
        expr("count(DISTINCT invoiceno) AS invoices"),
        expr("sum(lines) AS line_count"),
        money_sum("amount").alias("revenue"),
    )


def customers_dim(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension."""
    return Lake(spark, lake_dir).store(
        "gold/customers",
        build_customer_dimension(read_table(spark, data_dir, SALES.entity)),
    )


def build_product_dimension(sales: DataFrame) -> DataFrame:
    """Aggregate by trimmed, uppercased stock code: most frequent description, latest price, date range and net units."""
    product_variants = (
        sales.filter("stockcode IS NOT NULL AND invoicedate IS NOT NULL")
        .groupBy("stockcode", "description", "unitprice")
        .agg(
            expr("count(*) AS lines"),
            expr("min(invoicedate) AS first"),
            expr("max(invoicedate) AS last"),
            expr("sum(quantity) AS units"),
        )
    )
    description_stats = product_variants.groupBy(
        expr("upper(trim(stockcode)) AS code"),
        expr("nullif(trim(description), '') AS text"),
    ).agg(
        expr("sum(lines) AS lines"),
        expr("max(if(unitprice > 0, struct(last, unitprice), NULL)) AS priced"),
        expr("min(first) AS first"),
        expr("max(last) AS last"),
        expr("sum(units) AS units"),
    )
    return (
        description_stats.filter("code != ''")
        .groupBy(col("code").alias("stockcode"))
        .agg(
            expr(
                "min(if(text IS NULL, NULL, struct(-lines, text))).text AS description"
            ),
            expr("count(text) AS descriptions"),
            expr("max(priced).unitprice AS latest_price"),
            expr("min(first) AS first_seen"),
            expr("max(last) AS last_seen"),
            expr("coalesce(sum(units), 0) AS net_units"),
        )
    )


def products_dim(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the product dimension."""
    return Lake(spark, lake_dir).store(
        "gold/products",
        build_product_dimension(read_table(spark, data_dir, SALES.entity)),
    )


def build_price_intervals(sales: DataFrame) -> DataFrame:
    """Merge each product's consecutive selling days into price intervals, using each day's most frequent price."""
    valid_sales = sales.filter(
        "stockcode IS NOT NULL AND invoicedate IS NOT NULL AND quantity > 0 AND unitprice > 0"
    )
    price_counts = valid_sales.groupBy(
        "stockcode", to_date("invoicedate").alias("day"), "unitprice"
    ).count()
    daily_prices = get_latest_records(
        price_counts, ["stockcode", "day"], ["count", "unitprice"]
    )
    # From here on there is one row per product and day, regardless of the number of sales lines.
    day_window = Window.partitionBy("stockcode").orderBy("day")
    price_runs = (
        daily_prices.withColumn(
            "changed", ~lag("unitprice").over(day_window).eqNullSafe(col("unitprice"))
        )
        .withColumn("run", count_if("changed").over(day_window))
        .groupBy("stockcode", "run", "unitprice")
        .agg(expr("min(day) AS valid_from"), expr("int(count(*)) AS selling_days"))
    )
    run_window = Window.partitionBy("stockcode").orderBy("run")
    return price_runs.select(
        "stockcode",
        "valid_from",
        lead("valid_from").over(run_window).alias("valid_to"),
        "unitprice",
        lag("unitprice").over(run_window).alias("previous_price"),
        "selling_days",
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's list-price intervals from the prices that it sold at."""
    return build_price_intervals(read_table(spark, data_dir, SALES.entity))
