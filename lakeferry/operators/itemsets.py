"""Mine frequent itemsets of any size by extending frequent pairs one item at a time.

An itemset is counted only in the baskets that contain its prefix, and each basket is projected onto
the frequent extensions of that prefix (tree projection: Agarwal, Aggarwal and Prasad, 2001). Every step
is a join and a partial aggregation. MLlib's FP-growth instead shuffles all of an item's baskets to one
task, and its recursion overflows the stack on a basket with about a thousand frequent items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from lakeferry.operators.cooccurrence import CooccurrenceCounts
from lakeferry.operators.reuse import materialize


def frequent_itemsets(cooccurrences: CooccurrenceCounts) -> DataFrame:
    """Return every itemset that meets `cooccurrences.threshold`, as sorted `items` with an exact `baskets` count."""
    itemsets = cooccurrences.items.selectExpr("array(id) AS ids", "baskets")
    level = _group_by_prefix(
        cooccurrences.pairs.selectExpr(
            "array(a) AS prefix", "b AS id", "shared AS baskets"
        )
    )
    baskets = cooccurrences.members.join(cooccurrences.items, "item").groupBy("basket")
    projected_baskets = baskets.agg(
        expr("sort_array(collect_list(id)) AS rest")
    ).selectExpr("array() AS prefix", "rest")
    projected_baskets = projected_baskets.withColumn("baskets", lit(1))
    while True:
        itemsets = itemsets.union(
            level.selectExpr("prefix", "inline(sets)").selectExpr(
                "prefix || array(id)", "baskets"
            )
        )
        extendable = level.filter("size(sets) > 1")
        if extendable.isEmpty():
            break
        # Merge baskets with the same prefix and remaining items into one weighted row.
        projected_baskets = materialize(
            _extend_prefixes(projected_baskets)
            .join(extendable, "prefix")
            .groupBy("prefix", expr("array_intersect(rest, sets.id) AS rest"))
            .agg(F.sum("baskets").alias("baskets"))
            .filter("size(rest) > 1")
        )
        candidates = _extend_prefixes(projected_baskets).selectExpr(
            "prefix", "explode(rest) AS id", "baskets"
        )
        support_counts = candidates.groupBy("prefix", "id").agg(
            F.sum("baskets").alias("baskets")
        )
        level = _group_by_prefix(
            support_counts.filter(col("baskets") >= cooccurrences.threshold)
        )

    decoded = itemsets.withColumn("id", explode("ids")).join(
        cooccurrences.items.select("id", "item"), "id"
    )
    return (
        decoded.groupBy("ids", "baskets")
        .agg(expr("sort_array(collect_list(item)) AS items"))
        .drop("ids")
    )


def _group_by_prefix(itemsets: DataFrame) -> DataFrame:
    return materialize(
        itemsets.groupBy("prefix").agg(
            expr("collect_list(struct(id, baskets)) AS sets")
        )
    )


def _extend_prefixes(projected_baskets: DataFrame) -> DataFrame:
    """Extend the prefix with each item of `rest` in turn, keeping only the lower IDs in `rest`."""
    exploded = projected_baskets.selectExpr(
        "*", "posexplode(rest) AS (position, id)"
    ).filter("position > 0")
    return exploded.selectExpr(
        "prefix || array(id) AS prefix", "slice(rest, 1, position) AS rest", "baskets"
    )
