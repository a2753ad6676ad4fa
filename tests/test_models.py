"""Tests for models: output shape on edge-case rows, no future data leakage, and accuracy on held-out sales."""

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql.functions import col

from lakeferry.plans import analytics, models
from lakeferry.plans.models.demand import forecast_demand
from lakeferry.plans.models.recommendations import recommend
from lakeferry.plans.models.repeat_purchase import score_repeat_purchases
from lakeferry.plans.models.segments import segment_customers
from lakeferry.sources.literals import literal
from lakeferry.sources.tables import read_table
from tests.brute_force import group_by
from tests.compare import (
    assert_same_rows,
    get_query_plan,
    records,
    rows,
    run_sql,
    read_stored_rows,
)

CUTOFF = datetime(2024, 10, 1)
FIRST_WEEK = datetime(2024, 12, 2)


def read_non_null_sales(data_dir, *required_columns):
    sales = (
        row
        for row in read_stored_rows(data_dir, "retail_transactions")
        if row.invoicedate and (row.quantity or 0) > 0
    )
    return [row for row in sales if None not in map(vars(row).get, required_columns)]


def get_shuffled_sales_before(spark, data_dir, cutoff):
    """Return sales strictly before `cutoff`, repartitioned to change the row order."""
    return (
        read_table(spark, data_dir, "retail_transactions")
        .where(col("invoicedate") < literal(cutoff))
        .repartition(5)
    )


def group_products_by_customer(purchases):
    return {
        key: {row.stockcode for row in group}
        for key, group in group_by(purchases, lambda row: row.customerid).items()
    }


def compute_roc_auc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_segments_cover_every_paying_customer_regardless_of_row_order(spark, shop_dir):
    segments_df = models.customer_segments(spark, shop_dir)
    assert_same_rows(
        segments_df.drop("segment"),
        [row[:4] for row in rows(analytics.customer_rfm(spark, shop_dir))],
    )
    assert_same_rows(
        segment_customers(get_shuffled_sales_before(spark, shop_dir, datetime.max)),
        rows(segments_df),
    )


def test_five_segments_explain_most_of_the_variance(spark, largest_dir):
    result = np.array(
        [row[1:] for row in rows(models.customer_segments(spark, largest_dir))],
        dtype=float,
    )
    features, labels = np.log1p(result[:, :3]), result[:, 3]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3, 4}
    inertia = sum(
        features[labels == segment].var(axis=0).sum() * (labels == segment).sum()
        for segment in range(5)
    )
    assert inertia <= 0.3 * (features**2).sum()


def test_repeat_scores_include_labels_without_target_leakage(spark, shop_dir):
    scores_df = models.repeat_purchase_scores(spark, shop_dir)
    expected = []
    for customer, purchases in group_by(
        read_non_null_sales(shop_dir, "customerid"), lambda row: row.customerid
    ).items():
        if prior_dates := [
            row.invoicedate for row in purchases if row.invoicedate < CUTOFF
        ]:
            bought_again = any(
                CUTOFF <= row.invoicedate < CUTOFF + timedelta(days=90)
                for row in purchases
            )
            expected.append((customer, max(prior_dates), bought_again))
    assert_same_rows(scores_df.drop("probability"), expected)
    assert all(0 <= row.probability <= 1 for row in records(scores_df))
    history_only_df = score_repeat_purchases(
        get_shuffled_sales_before(spark, shop_dir, CUTOFF), CUTOFF.date()
    )
    assert_same_rows(
        history_only_df.drop("bought_again"), rows(scores_df.drop("bought_again"))
    )


def test_repeat_scores_outperform_recency_and_base_rate_baselines(spark, largest_dir):
    _, last_purchase, bought_again, probability = map(
        np.array, zip(*rows(models.repeat_purchase_scores(spark, largest_dir)))
    )
    assert compute_roc_auc(probability, bought_again) >= compute_roc_auc(
        last_purchase, bought_again
    )
    assert ((probability - bought_again) ** 2).mean() <= 0.8 * bought_again.var()


def test_recommendations_rank_top_unpurchased_products_without_leakage(spark, shop_dir):
    result_df = models.product_recommendations(spark, shop_dir)
    past_purchases = group_products_by_customer(
        row
        for row in read_non_null_sales(shop_dir, "customerid", "stockcode")
        if row.invoicedate < CUTOFF
    )
    all_products = set().union(*past_purchases.values())
    recs_by_customer = group_by(
        sorted(records(result_df), key=lambda row: row.place),
        lambda row: row.customerid,
    )
    assert recs_by_customer.keys() <= past_purchases.keys()
    for customer, products in past_purchases.items():
        recs, candidates = recs_by_customer[customer], all_products - products
        assert [row.place for row in recs] == [*range(1, min(10, len(candidates)) + 1)]
        assert len({row.stockcode for row in recs} & candidates) == len(recs)
        assert [row.score for row in recs] == sorted(
            (row.score for row in recs), reverse=True
        )
    assert_same_rows(
        recommend(get_shuffled_sales_before(spark, shop_dir, CUTOFF), CUTOFF),
        rows(result_df),
    )


def test_recommendations_broadcast_neither_purchases_nor_candidates(spark, shop_dir):
    assert "Broadcast" not in get_query_plan(
        models.product_recommendations(spark, shop_dir)
    )


def test_recommendations_outperform_popularity_baseline(spark, largest_dir):
    def query_purchases(date_filter):
        valid_filter = (
            "customerid IS NOT NULL AND stockcode IS NOT NULL AND quantity > 0"
        )
        query = f"SELECT customerid, list(stockcode) FROM retail_transactions WHERE {valid_filter} AND {date_filter} GROUP BY ALL"
        return {
            customer: set(products)
            for customer, products in rows(run_sql(largest_dir, query))
        }

    past_purchases = query_purchases(f"invoicedate < '{CUTOFF}'")
    holdout_purchases = query_purchases(f"invoicedate >= '{CUTOFF}'")
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout_purchases.get(customer, set()).intersection(
                [code for code in best_sellers if code not in products][:10]
            )
        )
        for customer, products in past_purchases.items()
    )
    recs = records(models.product_recommendations(spark, largest_dir))
    assert (
        sum(row.stockcode in holdout_purchases.get(row.customerid, ()) for row in recs)
        >= 1.1 * baseline_hits
    )


def test_forecasts_cover_every_known_product_without_leakage(spark, shop_dir):
    forecast_df = models.weekly_demand_forecast(spark, shop_dir)
    weeks = [FIRST_WEEK + timedelta(weeks=offset) for offset in range(4)]
    expected = [
        (
            product,
            week.date(),
            sum(
                row.quantity
                for row in sales
                if week <= row.invoicedate < week + timedelta(weeks=1)
            ),
        )
        for product, sales in group_by(
            read_non_null_sales(shop_dir, "stockcode"), lambda row: row.stockcode
        ).items()
        if any(row.invoicedate < FIRST_WEEK for row in sales)
        for week in weeks
    ]
    assert_same_rows(forecast_df.drop("forecast_units"), expected)
    assert all(0 <= row.forecast_units < float("inf") for row in records(forecast_df))
    history_only_df = forecast_demand(
        get_shuffled_sales_before(spark, shop_dir, FIRST_WEEK), FIRST_WEEK.date()
    )
    assert_same_rows(
        history_only_df.drop("actual_units"), rows(forecast_df.drop("actual_units"))
    )


def test_forecasts_outperform_last_week_and_zero_baselines(spark, largest_dir):
    last_week_start = FIRST_WEEK - timedelta(weeks=1)
    last_week_filter = f"invoicedate >= '{last_week_start}' AND invoicedate < '{FIRST_WEEK}' AND quantity > 0"
    query = f"SELECT stockcode, sum(quantity)::BIGINT FROM retail_transactions WHERE {last_week_filter} GROUP BY ALL"
    last_week_units = dict(rows(run_sql(largest_dir, query)))
    forecast = records(models.weekly_demand_forecast(spark, largest_dir))
    total_abs_error = sum(
        abs(row.actual_units - row.forecast_units) for row in forecast
    )
    assert total_abs_error <= 0.9 * sum(
        abs(row.actual_units - last_week_units.get(row.stockcode, 0))
        for row in forecast
    )
    assert total_abs_error < sum(row.actual_units for row in forecast)


def test_models_handle_small_dataset_of_identical_customers(spark):
    sales_df = spark.range(3).selectExpr(
        "string(id) AS customerid",
        "'1' AS invoiceno",
        "'A1' AS stockcode",
        "1 AS quantity",
        "2.5 AS unitprice",
        "TIMESTAMP_NTZ'2024-01-01' AS invoicedate",
    )
    assert len({row.segment for row in records(segment_customers(sales_df))}) == 1
    assert score_repeat_purchases(sales_df, CUTOFF.date()).count() == 3
    assert recommend(sales_df, CUTOFF).isEmpty()
