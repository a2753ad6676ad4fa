"""Connected components by iterative graph contraction.

Each iteration merges the nodes that are connected within a partition, then continues with the edges
remaining between the merged nodes. Representatives are chosen by a different hash in each iteration,
which shrinks any graph, including long chains, by a constant factor on average (Boegeholz, Brand and
Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from lakeferry.operators.reuse import materialize
from lakeferry.session import register_module_by_value

register_module_by_value(__name__)


def connected_components(edges: DataFrame, edges_per_task: int = 100_000) -> DataFrame:
    """Label each `node` of the edge list (`a`, `b`) with its `component`, identified by a representative node."""
    node_type = edges.schema["a"].dataType.simpleString()
    parent_maps = []
    edges = materialize(_normalize_edges(edges))
    while edge_count := edges.count():
        ranked = edges.selectExpr(
            "a",
            "b",
            *(f"xxhash64({side}, {len(parent_maps)}) AS {side}_rank" for side in "ab"),
        )
        # Partition by both endpoints so that a high-degree node is spread across all tasks.
        candidate_parents = ranked.repartition(
            ceil(edge_count / edges_per_task), "a", "b"
        ).mapInPandas(_contract, f"node {node_type}, rank bigint, parent {node_type}")
        parents = materialize(
            candidate_parents.groupBy("node").agg(
                expr("min(struct(rank, parent)).parent AS parent")
            )
        )
        parent_maps.append(parents)
        edges = materialize(
            _normalize_edges(
                _replace_with_parents(
                    _replace_with_parents(edges, "a", parents), "b", parents
                )
            )
        )

    labels = (
        parent_maps.pop()
        if parent_maps
        else edges.selectExpr("a AS node", "b AS parent")
    )
    for parents in reversed(parent_maps):
        labels = materialize(_replace_with_parents(parents, "parent", labels))
    return labels.selectExpr("node", "parent AS component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _replace_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in `column` with its parent, if it has one."""
    joined = df.join(
        parents.selectExpr(f"node AS {column}", "parent AS _new"), column, "left"
    )
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")


def _contract(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-ranked node reachable through this partition's edges."""
    frames = list(chunks)
    if not frames:
        return
    edges = pd.concat(frames)
    endpoints = pd.concat(
        edges[[side, f"{side}_rank"]].set_axis(["node", "rank"], axis=1)
        for side in "ab"
    )
    nodes = endpoints.drop_duplicates("node").sort_values(["rank", "node"])
    node_ids = pd.Index(nodes["node"])
    a = node_ids.get_indexer(edges["a"])
    b = node_ids.get_indexer(edges["b"])
    root = np.arange(len(node_ids))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pd.DataFrame(
        {
            "node": node_ids,
            "rank": nodes["rank"].to_numpy()[root],
            "parent": node_ids[root],
        }
    )
