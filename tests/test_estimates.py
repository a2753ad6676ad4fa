"""Tests that check sketches and samples against exact results, within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from math import ceil

import pytest

from lakeferry.plans import analytics, quality
from lakeferry.plans.analytics.adhoc import sample_invoices_by_country
from lakeferry.plans.analytics.trends import daily_sketches, estimate_distinct_counts
from lakeferry.plans.quality.profiles import CANDIDATE_KEYS, find_heavy_hitters
from lakeferry.sources.tables import read_table
from lakeferry.storage.lake import Lake
from tests.brute_force import group_by
from tests.compare import assert_same_rows, records, rows, read_stored_rows


def test_approx_distinct_counts_are_within_tolerance_at_every_grain(spark, data_dir):
    sales = [
        row
        for row in read_stored_rows(data_dir, "retail_transactions")
        if row.invoicedate
    ]
    sales_by_period = (
        group_by(sales, lambda row: ("day", row.invoicedate.date(), row.country))
        | group_by(
            sales,
            lambda row: ("month", row.invoicedate.date().replace(day=1), row.country),
        )
        | group_by(sales, lambda row: ("all", None, row.country))
    )
    result = rows(analytics.approx_distinct_customers(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in result],
        [(*key, len(lines)) for key, lines in sales_by_period.items()],
    )
    for row in result:
        for estimate, column in zip(row[4:], ("customerid", "invoiceno")):
            exact = len(
                {getattr(line, column) for line in sales_by_period[row[:3]]} - {None}
            )
            assert estimate == pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def test_merged_daily_sketches_count_each_customer_once_at_high_cardinality(spark):
    sales_df = spark.range(600_000).selectExpr(
        "timestampadd(DAY, int(id % 7), TIMESTAMP_NTZ'2024-01-01') AS invoicedate",
        "'Norvalia' AS country",
        "string(id div 3) AS customerid",
        "string(id) AS invoiceno",
    )
    [month] = records(
        estimate_distinct_counts(daily_sketches(sales_df)).filter("grain = 'month'")
    )
    assert (month.customers, month.invoices) == pytest.approx(
        (200_000, 600_000), rel=0.05
    )


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    sales = read_stored_rows(data_dir, "retail_transactions")
    result = records(quality.approx_heavy_keys(spark, data_dir))
    for column in CANDIDATE_KEYS:
        counts = Counter(
            value for row in sales if (value := getattr(row, column)) is not None
        )
        total, reported = counts.total(), {
            row.key_value: row for row in result if row.column_name == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.005 * total
        } <= reported.keys()
        for value, row in reported.items():
            assert row.non_null_rows == total and counts[value] >= 0.004 * total
            assert abs(row.estimated_rows - counts[value]) <= 0.001 * total


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 1000 < 5 THEN '' WHEN id % 10000 > 9960 THEN 'light' ELSE string(id) END AS key"
    [heavy_hitter] = records(
        find_heavy_hitters(
            spark.range(400_000).selectExpr(key_expr, "string(NULL) AS empty"),
            ["key", "empty"],
        )
    )
    assert (heavy_hitter.key_value, heavy_hitter.estimated_rows) == (
        "",
        pytest.approx(2000, abs=400),
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sales = read_stored_rows(data_dir, "retail_transactions")
    valid_sales = (
        row
        for row in sales
        if row.invoicedate and (row.quantity or 0) > 0 and (row.unitprice or 0) > 0
    )
    groups = group_by(
        valid_sales, lambda row: (row.country, row.invoicedate.date().replace(day=1))
    )
    result = records(quality.approx_line_value_quantiles(spark, data_dir))
    assert len(result) == len(groups)
    for row in result:
        values = sorted(
            line.quantity * line.unitprice
            for line in groups[row.country, row.month_start]
        )
        assert (row.line_count, row.max_value) == (
            len(values),
            values[-1],
        ) and row.p50 <= row.p90 <= row.p99
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = len(values) / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_stratified_sample_has_complete_invoices_and_exact_sizes_regardless_of_row_order(
    spark, data_dir, lake_dir
):
    sales = (
        row
        for row in read_stored_rows(data_dir, "retail_transactions")
        if row.invoiceno is not None
    )
    invoices = group_by(sales, lambda row: row.invoiceno)
    country_by_invoice = {
        key: min({line.country for line in lines} - {None}, default=None)
        for key, lines in invoices.items()
    }
    stratum_sizes = Counter(country_by_invoice.values())

    sample_df = analytics.notebook_invoice_sample(spark, data_dir, lake_dir)
    sampled_rows = records(sample_df)
    assert Counter(row.country for row in sampled_rows) == {
        name: ceil(size / 20) for name, size in stratum_sizes.items()
    }
    for row in sampled_rows:
        assert (row.country, row.line_count) == (
            country_by_invoice[row.invoiceno],
            len(invoices[row.invoiceno]),
        )
        assert row.weight == stratum_sizes[row.country] / ceil(
            stratum_sizes[row.country] / 20
        )
    assert Lake(spark, lake_dir).read("gold/sample_lines").count() == sum(
        row.line_count for row in sampled_rows
    )
    shuffled_df = read_table(spark, data_dir, "retail_transactions").repartition(5)
    assert_same_rows(
        sample_invoices_by_country(shuffled_df, one_in=20), rows(sample_df)
    )
