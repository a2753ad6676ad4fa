"""Segment customers with k-means on recency, frequency and spend (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, log1p, stddev_pop

from lakeferry.operators.reuse import order_deterministically
from lakeferry.plans.analytics.customers import customer_value
from lakeferry.shop import SALES
from lakeferry.sources.tables import read_table

MEASURES = ["recency_days", "invoices", "spend"]

# Round means and standard deviations to this many decimal places so summation order can't change a segment.
_DIGITS = 9


def segment_customers(
    sales: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a `segment` to `customer_value` by clustering the three log-transformed, standardised measures."""
    customers = customer_value(sales)
    log_features = [log1p(col(name).cast("double")) for name in MEASURES]
    count, *moments = customers.agg(
        F.count("*"), *(array(avg(x), stddev_pop(x)) for x in log_features)
    ).first()
    if count == 0:
        return customers.withColumn("segment", lit(0))
    means, stddevs = ([round(moment[n], _DIGITS) for moment in moments] for n in (0, 1))
    scaled = (
        (x - mean) / stddev if stddev else lit(0.0)
        for x, mean, stddev in zip(log_features, means, stddevs)
    )
    features = customers.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        order_deterministically(features, "customerid")
    )
    return model.transform(features).drop("features")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments; the result is deterministic for the same sales."""
    return segment_customers(read_table(spark, data_dir, SALES.entity))
