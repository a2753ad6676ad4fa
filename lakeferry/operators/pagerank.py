"""Weighted PageRank on an undirected graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lakeferry.operators.reuse import cached, materialize
from lakeferry.session import get_shuffle_partitions

# Bounds the recomputation after an executor failure and keeps query plans small.
_ITERATIONS_PER_CHECKPOINT = 5

_EDGES_PER_TASK = 5_000_000


def pagerank(
    edges: DataFrame, iterations: int, damping: float = 0.85, slice_arcs: int = 100_000
) -> DataFrame:
    """Return each `node` with its degree (`neighbours`), weighted degree (`strength`) and PageRank `score`.

    `edges` lists each undirected edge once, as `a`, `b` and `weight`. Scores start uniform and sum to 1.
    Edges are partitioned once and cached as adjacency lists, one row per slice, with high-degree nodes split
    into slices of about `slice_arcs` edges. Each iteration joins scores to these rows rather than to every
    edge, and pre-aggregates the contributions within each task before the shuffle.
    """
    directed_edges = materialize(edges).selectExpr(
        "stack(2, a, b, b, a) AS (node, target)", "weight"
    )
    degree = count("*").alias("neighbours")
    nodes = materialize(
        directed_edges.groupBy("node").agg(degree, F.sum("weight").alias("strength"))
    )
    node_count = max(nodes.count(), 1)

    # Iterating on score / strength takes one join per iteration, since a node's incoming weights sum to its strength.
    shares = nodes.select(
        "node", "neighbours", (lit(1 / node_count) / col("strength")).alias("share")
    )
    new_score = (1 - damping) / node_count + damping * expr("sum(share * weight)")
    target = col("target").alias("node")
    new_share = (new_score / F.sum("weight")).alias("share")
    slice_ids = explode(sequence(lit(0), _slice_count(slice_arcs) - 1)).alias("slice")
    with cached(
        build_adjacency_lists(partition_edges(directed_edges, nodes, slice_arcs))
    ) as adjacency:
        for iteration in range(1, iterations + 1):
            replicated_shares = shares.select("node", slice_ids, "share").hint(
                "shuffle_hash"
            )
            contributions = adjacency.join(
                replicated_shares, ["node", "slice"]
            ).selectExpr("*", "posexplode(targets) AS (place, target)")
            shares = (
                contributions.withColumn("weight", expr("weights[place]"))
                .groupBy(target)
                .agg(degree, new_share)
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                shares = materialize(shares)
    ranked = nodes.join(shares.drop("neighbours"), "node")
    return ranked.selectExpr(
        "node", "neighbours", "strength", "share * strength AS score"
    )


def partition_edges(edges: DataFrame, nodes: DataFrame, slice_arcs: int) -> DataFrame:
    """Partition (`node`, `target`) edges by `node` and a `slice` salt. `nodes` supplies the degrees in `neighbours`."""
    high_degree_nodes = materialize(
        nodes.select("node", _slice_count(slice_arcs).alias("slices")).filter(
            "slices > 1"
        )
    )
    salt = pmod(xxhash64("target"), coalesce("slices", lit(1)))
    salted_edges = (
        edges.join(high_degree_nodes, "node", "left")
        .withColumn("slice", salt)
        .drop("slices")
    )
    num_partitions = (nodes.agg(F.sum("neighbours")).first()[0] or 0) // _EDGES_PER_TASK
    return salted_edges.repartition(
        max(num_partitions, get_shuffle_partitions(edges.sparkSession)), "node", "slice"
    )


def build_adjacency_lists(salted_edges: DataFrame) -> DataFrame:
    """Return one row per node and slice, with parallel arrays of edge `targets` and `weights`."""
    adjacency = salted_edges.groupBy("node", "slice").agg(
        collect_list(struct("target", "weight")).alias("arcs")
    )
    return adjacency.selectExpr(
        "node", "slice", "arcs.target AS targets", "arcs.weight AS weights"
    )


def _slice_count(slice_arcs: int) -> Column:
    return ceil(col("neighbours") / slice_arcs)
