"""Predict the probability that a customer makes a repeat purchase within 90 days.

A logistic regression is trained on earlier cutoffs, whose labels were all known before the scoring cutoff.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    expr,
    lit,
    to_date,
)

from lakeferry.operators.reuse import order_deterministically, materialize
from lakeferry.shop import SALES, filter_purchases
from lakeferry.sources.tables import read_table

CUTOFF = date(2024, 10, 1)
HORIZON_DAYS = 90

_FEATURES = (
    "recency",
    "tenure",
    "visits",
    "visits_in_horizon",
    "visits_in_year",
    "fading_visits / 1e6",
    # Recency relative to the customer's typical interval between purchases.
    f"recency * visits / (tenure - least(recency, tenure) + {HORIZON_DAYS})",
)


def build_customer_snapshots(
    sales: DataFrame, cutoff: date, earlier_cutoffs: int
) -> DataFrame:
    """Build customer features and the `bought_again` label at the cutoff (`step` 0) and whole horizons before it."""
    visits = filter_purchases(sales).groupBy(
        "customerid", to_date("invoicedate").alias("day")
    )
    visits_with_age = (
        visits.agg(F.max("invoicedate").alias("time"))
        .withColumn("step", explode(lit(list(range(earlier_cutoffs + 1)))))
        .withColumn("age", datediff(lit(cutoff), "day") - col("step") * HORIZON_DAYS)
    )
    snapshots = visits_with_age.groupBy("customerid", "step").agg(
        expr("max(time) FILTER (WHERE age > 0) AS last_purchase"),
        expr("min(age) FILTER (WHERE age > 0) AS recency"),
        expr("max(age) AS tenure"),
        expr("count_if(age > 0) AS visits"),
        expr(f"count_if(age BETWEEN 1 AND {HORIZON_DAYS}) AS visits_in_horizon"),
        expr("count_if(age BETWEEN 1 AND 365) AS visits_in_year"),
        # Sum as integer millionths so the result doesn't depend on summation order.
        expr(
            f"sum(if(age > 0, bigint(1e6 * pow(0.5, age / {HORIZON_DAYS})), 0)) AS fading_visits"
        ),
        expr(f"count_if(age <= 0 AND age > -{HORIZON_DAYS}) > 0 AS bought_again"),
    )
    return snapshots.filter("visits > 0")


def score_repeat_purchases(
    sales: DataFrame, cutoff: date, earlier_cutoffs: int = 4
) -> DataFrame:
    """Return the predicted `probability` and actual outcome for each customer with a purchase before the cutoff.

    Each customer contributes at most `earlier_cutoffs` training rows, one horizon apart; four cover a year
    of seasonality. Each row's features use the customer's full history up to that row's cutoff.
    """
    features = [expr(f"log1p({feature})") for feature in _FEATURES]
    snapshots = materialize(build_customer_snapshots(sales, cutoff, earlier_cutoffs))
    training_snapshots = snapshots.filter("step > 0")
    total_count, positive_count = training_snapshots.agg(
        count("*"), count_if("bought_again")
    ).first()
    probability = lit((positive_count + 1) / (total_count + 2))
    if 0 < positive_count < total_count:
        training_data = order_deterministically(
            training_snapshots, "customerid", "step"
        ).select(
            array_to_vector(array(*features)).alias("features"),
            expr("double(bought_again) AS label"),
        )
        model = LogisticRegression(regParam=0.001, maxIter=25).fit(training_data)
        log_odds = sum(
            (x * float(weight) for x, weight in zip(features, model.coefficients)),
            lit(model.intercept),
        )
        probability = F.round(1 / (1 + exp(-log_odds)), 6)
    scoring_snapshots = snapshots.filter("step = 0")
    return scoring_snapshots.select(
        "customerid", "last_purchase", "bought_again", probability.alias("probability")
    )


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the customers as of October 2024, holding out the 90 days that followed."""
    return score_repeat_purchases(read_table(spark, data_dir, SALES.entity), CUTOFF)
