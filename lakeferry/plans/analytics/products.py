"""Product rankings by revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, struct

from lakeferry.operators.reuse import materialize
from lakeferry.operators.running import running_sum, with_range_blocks
from lakeferry.shop import SALES, line_amount, money_sum, period_start, get_priced_lines
from lakeferry.sources.tables import read_table

# A product gets the first class whose threshold exceeds the cumulative revenue share of higher-ranked products.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def best_sellers(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by revenue for each country and quarter, with their revenue share."""
    market = struct("country", period_start("quarter").alias("quarter_start")).alias(
        "market"
    )
    products = materialize(
        get_priced_lines(sales.filter("stockcode IS NOT NULL"))
        .groupBy(market, "stockcode")
        .agg(money_sum("amount").alias("revenue"), F.sum("quantity").alias("net_units"))
    )
    totals = products.groupBy("market").agg(F.sum("revenue").alias("total"))
    # Spark pushes the rank filter down as a per-task window group limit, so no task sorts an entire market.
    rank = row_number().over(
        Window.partitionBy("market").orderBy(desc("revenue"), "stockcode")
    )
    top_products = products.withColumn("place", rank).filter(col("place") <= top_n)
    share = "if(total > 0, double(revenue) / total, NULL) AS share"
    return top_products.join(totals, "market").selectExpr(
        "market.*", "place", "stockcode", "revenue", "net_units", share
    )


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten best-selling products for each country and quarter."""
    return best_sellers(read_table(spark, data_dir, SALES.entity))


def abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products with positive revenue and compute their cumulative revenue share and ABC class."""
    revenue = (
        sales.filter("stockcode IS NOT NULL")
        .groupBy("stockcode")
        .agg(money_sum(line_amount()).alias("revenue"))
    )
    order_by = [desc("revenue"), "stockcode"]
    products = with_range_blocks(revenue.filter("revenue > 0"), order_by)
    ranked = running_sum(
        products,
        {"place": lit(1), "through": col("revenue")},
        [],
        col("block"),
        order_by,
    )
    return ranked.withColumn(
        "total", products.agg(F.sum("revenue")).scalar()
    ).selectExpr(
        "stockcode",
        "place",
        "revenue",
        "double(through) / total AS cumulative_share",
        f"""CASE WHEN (through - revenue) * 100 < total * {CLASS_A_PERCENT} THEN 'A'
                 WHEN (through - revenue) * 100 < total * {CLASS_B_PERCENT} THEN 'B' ELSE 'C' END AS abc_class""",
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of revenue."""
    return abc_classes(read_table(spark, data_dir, SALES.entity))
