"""Market basket analysis. A basket is the set of products sold on one invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry.operators.cooccurrence import count_cooccurrences
from lakeferry.operators.itemsets import frequent_itemsets
from lakeferry.operators.pagerank import pagerank
from lakeferry.shop import SALES
from lakeferry.sources.tables import read_table


def basket_lines(sales: DataFrame) -> DataFrame:
    return (
        sales.filter("quantity > 0")
        .selectExpr("invoiceno AS basket", "stockcode AS item")
        .dropna()
    )


def find_product_pairs(sales: DataFrame, at_least: int = 5) -> DataFrame:
    """Return the product pairs that co-occur in `at_least` or more baskets, with confidence and lift."""
    cooccurrences = count_cooccurrences(basket_lines(sales), at_least)
    pairs = cooccurrences.pairs
    for side in "ab":
        pairs = pairs.join(
            cooccurrences.items.selectExpr(
                f"id AS {side}", f"struct(item, baskets) AS {side}_product"
            ),
            side,
        )
    ordered = pairs.selectExpr(
        "least(a_product, b_product) AS a",
        "greatest(a_product, b_product) AS b",
        "shared",
    )
    return ordered.selectExpr(
        "a.item AS product_a",
        "b.item AS product_b",
        "shared AS baskets_both",
        "a.baskets AS baskets_a",
        "b.baskets AS baskets_b",
        "shared / a.baskets AS confidence_a_to_b",
        f"double(shared) * {cooccurrences.basket_count} / (double(a.baskets) * b.baskets) AS lift",
    )


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product pairs that co-occur in at least five baskets."""
    return find_product_pairs(read_table(spark, data_dir, SALES.entity))


def find_frequent_product_sets(
    sales: DataFrame, min_percent: int = 1, at_least: int = 5
) -> DataFrame:
    """Return the itemsets that occur in a minimum of `at_least` baskets and `min_percent` percent of all baskets."""
    cooccurrences = count_cooccurrences(basket_lines(sales), at_least, min_percent)
    return frequent_itemsets(cooccurrences).selectExpr(
        "array_join(items, '|') AS products",
        "size(items) AS set_size",
        "baskets",
        f"baskets / {cooccurrences.basket_count} AS support",
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent product itemsets of any size with a minimum support of 1%."""
    return find_frequent_product_sets(read_table(spark, data_dir, SALES.entity))


def copurchase_rank(
    sales: DataFrame, at_least: int = 2, iterations: int = 20
) -> DataFrame:
    """Compute weighted PageRank on the graph of products that co-occur in `at_least` or more baskets."""
    cooccurrences = count_cooccurrences(basket_lines(sales), at_least)
    ranks = pagerank(
        cooccurrences.pairs.withColumnRenamed("shared", "weight"), iterations
    )
    return (
        cooccurrences.items.selectExpr("id AS node", "item AS stockcode")
        .join(ranks, "node")
        .drop("node")
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by centrality in the co-purchase graph to identify the catalog's core products."""
    return copurchase_rank(read_table(spark, data_dir, SALES.entity))
