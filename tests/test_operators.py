"""Tests that check the generic operators against brute-force results on data with hot keys, nulls and ties."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations
from math import ceil
from random import Random

import pytest
from pyspark.sql.functions import col, expr, lit

from lakeferry.operators.as_of import join_as_of
from lakeferry.operators.components import connected_components
from lakeferry.operators.cooccurrence import count_cooccurrences
from lakeferry.operators.itemsets import frequent_itemsets
from lakeferry.operators.latest import get_latest_records
from lakeferry.operators.pagerank import build_adjacency_lists, pagerank
from lakeferry.operators.quantiles import cumulative_counts, percentiles
from lakeferry.operators.reuse import materialize
from lakeferry.operators.running import with_preceding_max, running_sum
from lakeferry.sources.literals import create_local_dataframe
from tests.brute_force import group_by
from tests.compare import assert_same_rows, rows


def test_running_aggregates_match_window_functions(spark):
    rng = Random(1)
    values = [
        (rng.choice(["hot"] * 5 + ["a", None]), n, rng.choice([None, -2, 1, 7]))
        for n in range(0, 900, 3)
    ]
    df = create_local_dataframe(spark, values, "key string, n long, value int")
    window_args = dict(keys=["key"], block=expr("n div 50"), order=["n"])
    result_df = with_preceding_max(
        running_sum(df, {"total": col("value")}, **window_args),
        {"peak": col("value")},
        **window_args,
    )
    window_sql = (
        "OVER (PARTITION BY key ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    expected_df = df.selectExpr(
        "*",
        f"sum(value) {window_sql} CURRENT ROW)",
        f"max(value) {window_sql} 1 PRECEDING)",
    )
    assert_same_rows(result_df, rows(expected_df))


def test_running_sum_accumulates_across_blocks_after_union_and_shuffle_join(
    spark, spark_settings
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    materialized_df = materialize(
        spark.range(200).selectExpr("id % 10 AS key", "id AS n")
    )
    union_df = materialized_df.filter("n % 20 < 10").union(
        materialized_df.filter("n % 20 >= 10")
    )
    joined_df = union_df.join(
        materialize(materialized_df.groupBy("key").count()), "key", "left_semi"
    )
    result_df = running_sum(
        joined_df, {"position": lit(1)}, ["key"], expr("n div 30"), ["n"]
    )
    assert_same_rows(result_df, [(n % 10, n, n // 10 + 1) for n in range(200)])


def test_get_latest_records_returns_entire_row_and_sorts_nulls_first(spark):
    values = [("a", None, "x"), ("a", 2, None), ("a", 1, "y"), (None, 1, "z")]
    df = create_local_dataframe(spark, values, "k string, n int, v string")
    assert_same_rows(
        get_latest_records(df, ["k"], ["n"], count_as="rows"),
        [("a", 2, None, 3), (None, 1, "z", 1)],
    )


def test_percentiles_are_exact(spark):
    rng = Random(2)
    values = [
        (rng.choice("aaab"), rng.choice([0, 0, rng.randrange(-99, 999)]))
        for _ in range(700)
    ]
    values.append(("c", 5))
    counts_df = cumulative_counts(
        create_local_dataframe(spark, values, "key string, value long"),
        ["key"],
        "value",
    )
    result_df = counts_df.groupBy("key").agg(
        *percentiles("value", {"p1": 1, "p80": 80, "p100": 100})
    )
    groups = group_by(sorted(values), lambda row: row[0])
    expected = [
        (key, *(group[ceil(len(group) * p / 100) - 1][1] for p in (1, 80, 100)))
        for key, group in groups.items()
    ]
    assert_same_rows(result_df, expected)


def test_as_of_join_finds_the_latest_version_across_days(spark):
    rng = Random(3)

    def generate_rows(count):
        timestamps = [None] + [
            datetime(2024, 1, 1) + timedelta(hours=9 * n) for n in range(25)
        ]
        return [
            (rng.choice(["hot", "hot", "a", None]), rng.choice(timestamps), n)
            for n in range(count)
        ]

    events = generate_rows(120)
    versions = generate_rows(25)
    result_df = join_as_of(
        create_local_dataframe(spark, events, "key string, at timestamp_ntz, n int"),
        create_local_dataframe(
            spark, versions, "key string, since timestamp_ntz, version int"
        ),
        ["key"],
        "at",
        "since",
    )

    def get_version_as_of(key, event_time):
        matches = [
            (valid_from, n)
            for k, valid_from, n in versions
            if key
            and event_time
            and valid_from
            and k == key
            and valid_from <= event_time
        ]
        return max(matches, default=(None, None))

    assert_same_rows(
        result_df, [(*row, *get_version_as_of(*row[:2])) for row in events]
    )


@pytest.mark.parametrize(("at_least", "chunk_items"), [(1, 512), (7, 512), (2, 8)])
def test_cooccurrence_counts_are_exact_with_hot_items_and_large_baskets(
    spark, at_least, chunk_items
):
    rng = Random(at_least)
    baskets = [set(range(60))] * 3 + [
        {0, *rng.choices(range(60), range(60, 0, -1), k=5)} for _ in range(200)
    ]
    lines = [
        (f"b{basket_id}", item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    df = create_local_dataframe(spark, lines + lines[:50], "basket string, item int")
    result = count_cooccurrences(df, at_least, chunk_items=chunk_items)

    item_by_id = dict(rows(result.items.select("id", "item")))
    actual = [
        (*sorted((item_by_id[a], item_by_id[b])), count)
        for a, b, count in rows(result.pairs)
    ]
    expected_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert result.basket_count == len(baskets)
    assert_same_rows(
        actual,
        [
            (*pair, count)
            for pair, count in expected_counts.items()
            if count >= at_least
        ],
    )


@pytest.mark.parametrize("busy_baskets", [0, 40, 1000])
def test_cooccurrence_counts_are_exact_when_items_are_hot_or_span_arrow_batches(
    spark, spark_settings, busy_baskets
):
    spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = Random(2)
    baskets = [
        set(rng.choices(range(40), range(40, 0, -1), k=1 + basket_id % 12))
        for basket_id in range(200)
    ]
    lines = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = create_local_dataframe(spark, lines, "basket int, item int")
    result = count_cooccurrences(df, 2, chunk_items=8, busy_baskets=busy_baskets)

    item_by_id = dict(rows(result.items.select("id", "item")))
    actual = [
        (*sorted((item_by_id[a], item_by_id[b])), count)
        for a, b, count in rows(result.pairs)
    ]
    expected_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert_same_rows(
        actual,
        [(*pair, count) for pair, count in expected_counts.items() if count >= 2],
    )


def test_frequent_itemsets_count_basket_containing_every_frequent_item(spark):
    triples = [
        (f"{item // 3}-{copy}", item) for item in range(1500) for copy in range(2)
    ]
    lines_df = create_local_dataframe(
        spark,
        triples + [("everything", item) for item in range(1500)],
        "basket string, item int",
    )
    itemsets = rows(frequent_itemsets(count_cooccurrences(lines_df, at_least=3)))
    assert Counter((support, len(items)) for support, items in itemsets) == {
        (3, 1): 1500,
        (3, 2): 1500,
        (3, 3): 500,
    }


def test_connected_components_handle_long_chains_and_stars_across_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, 1001 + n) for n in range(300)]
        + [(5000, 5001), (5001, 5000)]
    )
    result_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), edges_per_task=100
    )
    groups = group_by(rows(result_df), lambda row: row[1]).values()
    components = sorted(sorted(node for node, _ in group) for group in groups)
    assert components == [[*range(301)], [*range(1000, 1301)], [5000, 5001]]


def test_pagerank_is_exact_when_high_degree_nodes_are_split(spark):
    edges = (
        [(0, n, n % 4 + 1) for n in range(1, 90)]
        + [(1, n, 2) for n in range(2, 30)]
        + [(200, 201, 5)]
    )
    adjacency = group_by(
        edges + [(b, a, weight) for a, b, weight in edges], lambda edge: edge[0]
    )
    weighted_degree = {
        node: sum(weight for *_, weight in out_edges)
        for node, out_edges in adjacency.items()
    }
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(6):
        incoming = {
            node: sum(
                scores[b] * weight / weighted_degree[b] for _, b, weight in out_edges
            )
            for node, out_edges in adjacency.items()
        }
        scores = {
            node: 0.15 / len(adjacency) + 0.85 * incoming[node] for node in adjacency
        }

    result_df = pagerank(
        create_local_dataframe(spark, edges, "a long, b long, weight long"),
        iterations=6,
        slice_arcs=7,
    )
    assert_same_rows(
        result_df,
        [
            (node, len(out_edges), weighted_degree[node], scores[node])
            for node, out_edges in adjacency.items()
        ],
    )


def test_adjacency_lists_have_one_row_per_slice(spark):
    edges_df = spark.range(100).selectExpr(
        "0L AS node", "id % 2 AS slice", "id AS target", "3 * id AS weight"
    )
    adjacency_by_slice = {
        slice_id: dict(zip(targets, weights))
        for _, slice_id, targets, weights in rows(build_adjacency_lists(edges_df))
    }
    assert adjacency_by_slice == {
        slice_id: {target: 3 * target for target in range(slice_id, 100, 2)}
        for slice_id in (0, 1)
    }
