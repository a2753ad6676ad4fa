"""Cluster bucketed candidates into near-duplicate groups without materializing the pairs as rows.

A *node* represents all exact duplicates of a text or vector. A bucket too large for one task is
hash-partitioned by node into parts, and each pair of parts forms a *tile* that is processed independently.
A tile emits one row per linked node, with its link count and local component root, so output size
stays linear in the shuffled input even when all nodes in a bucket are near duplicates of each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lakeferry.llm.batches import Batches, align_batches_to_groups
from lakeferry.llm.frames import checkpoint_and_cleanup
from lakeferry.llm.ragged import run_offsets, min_by_label
from lakeferry.operators.components import connected_components

# Takes two row slices of a batch and returns a boolean matrix of the linked pairs.
PairPredicate = Callable[[slice, slice], np.ndarray]


def link_within_buckets(
    members_df: DataFrame,
    bucket_keys: Sequence[str],
    prepare: Callable[[pa.RecordBatch], PairPredicate],
) -> DataFrame:
    """Compare each pair of nodes within a bucket once.

    `members_df` must contain the numeric `bucket_keys` columns, `parts` (the bucket's part count), `node`,
    `copies` (the node's row count), and any columns that `prepare` reads. Returns one row per linked `node`
    with `links` (the total copies of its neighbours) and its connected `component`.
    """
    part = pmod(xxhash64("node"), col("parts"))
    other_part = col("other")
    tile_keys = [*bucket_keys, "low_part", "high_part"]
    tiles_df = (
        members_df.withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
        .withColumns(
            {
                "low_part": least(part, other_part),
                "high_part": greatest(part, other_part),
                "is_low": part <= other_part,
            }
        )
        .drop("other", "parts")
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, desc("is_low"))
    )
    tile_links_df = tiles_df.mapInArrow(
        partial(_link_tiles, tile_keys=tile_keys, prepare=prepare),
        "node binary, links bigint, root binary",
    )
    nodes_df = checkpoint_and_cleanup(
        tile_links_df.groupBy("node").agg(
            F.sum("links").alias("links"), collect_set("root").alias("roots")
        )
    )

    # Most nodes have the same root in every tile, so only nodes with multiple roots require merging components.
    nodes_df = nodes_df.withColumn("root", array_min("roots"))
    root_edges_df = nodes_df.select(col("root").alias("a"), explode("roots").alias("b"))
    joined_df = nodes_df.join(
        connected_components(root_edges_df).withColumnRenamed("node", "root"),
        "root",
        "left",
    )
    return joined_df.select(
        "node", "links", coalesce("component", "root").alias("component")
    )


def describe_groups(nodes_df: DataFrame, linked_df: DataFrame) -> DataFrame:
    """Compute `n_links`, `group_id` and `leads` for each `node`, given its `copies` and `first_id`.

    `group_id` is the smallest id in the group, and `leads` flags the single representative node with that id.
    """
    nodes_df = nodes_df.select("node", "copies", "first_id")
    members_df = checkpoint_and_cleanup(nodes_df.join(linked_df, "node"))
    leader = F.min(struct(col("first_id").isNull(), "first_id", "node")).alias("leader")
    with_leader_df = members_df.join(
        checkpoint_and_cleanup(members_df.groupBy("component").agg(leader)), "component"
    ).select("node", "links", "leader")
    result_df = nodes_df.join(with_leader_df, "node", "left").selectExpr(
        "node",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(leader.first_id, first_id) AS group_id",
        "coalesce(leader.node = node, true) AS leads",
    )
    # Checkpoint so the join back to the input is a plain shuffle join, where Spark can split skewed node keys.
    return checkpoint_and_cleanup(result_df)


def _link_tiles(
    batches: Batches,
    tile_keys: Sequence[str],
    prepare: Callable[[pa.RecordBatch], PairPredicate],
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, tile_keys):
        predicate = prepare(batch)
        copies = batch["copies"].to_numpy()
        bounds = run_offsets(*(batch[key].to_numpy() for key in tile_keys))
        starts, stops = bounds[:-1], bounds[1:]
        splits = starts + np.add.reduceat(
            batch["is_low"].cast(pa.int64()).to_numpy(), starts
        )
        same_part = (batch["low_part"].to_numpy() == batch["high_part"].to_numpy())[
            starts
        ]

        link_counts = np.zeros(len(batch), np.int64)
        labels = np.arange(len(batch))
        for start, split, stop, is_self_join in zip(
            starts.tolist(), splits.tolist(), stops.tolist(), same_part
        ):
            left = slice(start, split)
            right = slice(start if is_self_join else split, stop)
            if left.start == left.stop or right.start == right.stop:
                continue
            adjacency = predicate(left, right)
            if is_self_join:
                np.fill_diagonal(adjacency, False)
            if adjacency.any():
                link_counts[left], link_counts[right] = (
                    adjacency @ copies[right],
                    copies[left] @ adjacency,
                )
                src, dst = np.nonzero(adjacency)
                labels[start:stop] = start + _component_labels(
                    stop - start, src, dst + right.start - start
                )

        node_order = pc.sort_indices(batch["node"]).to_numpy()
        roots = batch["node"].take(
            node_order[min_by_label(labels, np.argsort(node_order))]
        )
        yield pa.record_batch(
            {"node": batch["node"], "links": link_counts, "root": roots}
        ).filter(link_counts > 0)


def _component_labels(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels
