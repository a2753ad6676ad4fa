"""Recommend products based on what similar customers buy.

Customers are clustered by purchase history, and all products are ranked within each cluster.
A customer who has bought P products has their top N new products within the cluster's first N + P
ranks, so the exact result doesn't require a cross join of customers and products.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit, map_from_arrays

from lakeferry.operators.reuse import cached, order_deterministically, materialize
from lakeferry.operators.running import with_row_number, with_range_blocks
from lakeferry.shop import SALES, filter_purchases
from lakeferry.sources.literals import literal
from lakeferry.sources.tables import read_table

CUTOFF = datetime(2024, 10, 1)

# Cluster scores are smoothed toward the overall purchase rate, with a prior weight of this many customers.
_PRIOR_CUSTOMERS = 20


def cluster_customers(
    purchases: DataFrame, num_clusters: int, num_features: int, max_iter: int, seed: int
) -> DataFrame:
    """Return each customer's cluster (`taste`) and number of `products`, using cosine k-means on their purchases."""
    terms = expr(f"collect_set(pmod(xxhash64(stockcode), {num_features})) AS terms")
    profiles = purchases.groupBy("customerid").agg(terms, count("*").alias("products"))
    vectors = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    ).transform(profiles)
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=max_iter,
        initMode="random",
        distanceMeasure="cosine",
    )
    with cached(
        order_deterministically(vectors.drop("terms"), "customerid")
    ) as customers:
        clustered = kmeans.fit(customers).transform(customers)
        return materialize(
            clustered.selectExpr("customerid", "prediction AS taste", "products")
        )


def rank_products_by_cluster(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank all products within each cluster by `score`, the estimated share of the cluster that buys the product."""
    cluster_sizes = dict(customers.groupBy("taste").count().collect())
    buyer_counts = (
        purchases.join(customers.hint("merge"), "customerid")
        .groupBy("stockcode", "taste")
        .count()
    )
    products = buyer_counts.groupBy("stockcode").agg(
        expr("map_from_entries(collect_list(struct(taste, count))) AS buyers"),
        (F.sum("count") / sum(cluster_sizes.values())).alias("overall"),
    )
    size_map = map_from_arrays(
        lit(list(cluster_sizes)), lit(list(cluster_sizes.values()))
    )
    score = f"(coalesce(buyers[taste], 0) + {_PRIOR_CUSTOMERS} * overall) / (members + {_PRIOR_CUSTOMERS}) AS score"
    scored = products.select(
        "*", explode(size_map).alias("taste", "members")
    ).selectExpr("taste", "stockcode", score)
    order_by = [desc("score"), "stockcode"]
    bucketed = with_range_blocks(scored, ["taste", *order_by])
    return with_row_number(bucketed, "rank", ["taste"], col("block"), order_by).drop(
        "block"
    )


def recommend(
    sales: DataFrame,
    cutoff: datetime,
    top_n: int = 10,
    seed: int = 1,
    num_clusters: int = 32,
    num_features: int = 2**14,
    max_iter: int = 8,
) -> DataFrame:
    """Return each customer's `top_n` highest-scoring products among those only others bought before the cutoff.

    K-means fits `num_clusters` clusters in at most `max_iter` iterations. For clustering only, products are
    hashed into `num_features` dimensions to bound the model size; no customers or products are sampled out.
    """
    history = filter_purchases(sales).filter(col("invoicedate") < literal(cutoff))
    purchases = materialize(
        history.select("customerid", "stockcode").dropna().distinct()
    )
    if purchases.isEmpty():
        return purchases.selectExpr(
            "customerid", "1 AS place", "stockcode", "0D AS score"
        )
    customers = cluster_customers(purchases, num_clusters, num_features, max_iter, seed)
    candidate_ranks = customers.selectExpr(
        "customerid", "taste", f"explode(sequence(1, products + {top_n})) AS rank"
    )
    # Force sort-merge joins: Spark estimates size from compressed, pre-explode files and would broadcast millions of rows.
    candidates = candidate_ranks.join(
        materialize(rank_products_by_cluster(purchases, customers)).hint("merge"),
        ["taste", "rank"],
    )
    unpurchased = candidates.join(
        purchases.hint("merge"), ["customerid", "stockcode"], "left_anti"
    )
    rank_expr = "row_number() OVER (PARTITION BY customerid ORDER BY rank) AS place"
    return unpurchased.selectExpr("customerid", rank_expr, "stockcode", "score").filter(
        col("place") <= top_n
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products to each customer, based on purchases before October 2024."""
    return recommend(read_table(spark, data_dir, SALES.entity), CUTOFF)
