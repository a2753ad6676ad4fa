"""Jaccard similarity self-join on word shingles using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join", 2018. Each shingle set
is represented by a MinHash signature of `TOKENS` tokens. A repetition starts with all sets in one bucket.
Each bucket samples an average of 1/threshold token positions and, for each position, partitions its sets
by their token at that position, so a similar pair shares at least one child bucket on average.
Small buckets are compared by brute force and large ones are split recursively. All repetitions needed
for the target recall are processed together, level by level.

The brute-force step compares sketches with one byte per token and clusters the candidate pairs. Only then are
texts fetched, once for all repetitions, to verify every pair in a cluster against its full shingle sets.
"""

from __future__ import annotations

from functools import partial, reduce
from math import ceil, floor, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from lakeferry.llm.batches import KIB, MIB, sliced_udf
from lakeferry.llm.frames import (
    digest,
    private,
    split_by_bloom_filter,
    checkpoint_and_cleanup,
    text_bytes,
    with_struct_fields,
    left_join_as_struct,
)
from lakeferry.llm.hashing import mixed, hash_multipliers
from lakeferry.llm.links import PairPredicate, describe_groups, link_within_buckets
from lakeferry.llm.ragged import RaggedArray, as_struct, concat_ranges, run_offsets
from lakeferry.llm.words import lower_case_words

TOKENS = 128
MAX_DEPTH = 8

# A pair is a candidate unless its sketch similarity is more than this many standard deviations below the threshold.
_SKETCH_MARGIN = 4.5

_NODES_PER_PART = 512
_BYTES_PER_PART = 2 * MIB
_SHINGLES_PER_MATMUL = 4096


class ChosenPathJoin:
    """Link documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    There are no false positives. A pair exactly at the threshold is found with probability about `recall`,
    even in the deepest buckets, and more similar pairs with higher probability. Buckets with at most
    `leaf_size` texts are not split further. Work, like the number of links, is quadratic in the size of a group
    of distinct near-duplicates, but is distributed across all tasks; exact duplicates add no extra cost.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with too few words has a single
    shingle of all its words, so null, empty and blank texts match each other. Duplicate rows are treated
    like any other exact duplicates. Null ids sort last. Empty input returns no rows.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        *,
        recall: float = 0.999,
        leaf_size: int = 256,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        if not (0 < threshold <= 1 and 0 < recall < 1 and shingle_words >= 1):
            raise ValueError(
                "threshold must lie in (0, 1], recall in (0, 1), and shingle_words be at least 1"
            )
        self.threshold = threshold
        self.shingle_words = shingle_words
        self.leaf_size = leaf_size
        self.runs = required_repetitions(threshold, recall)
        self.id_column = id_column
        self.text_column = text_column

    def group(self, docs: DataFrame) -> DataFrame:
        """Add `n_links` (number of other rows linked directly) and `group_id` (smallest id in the connected component)."""
        group_column = private("group")
        groups = self._groups(docs).drop("leads")
        joined = left_join_as_struct(
            docs, {"node": digest(text_bytes(self.text_column))}, groups, group_column
        )
        return with_struct_fields(joined, col(group_column)).drop(group_column)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per group, choosing one with the smallest id."""
        node_column = private("node")
        id_hash_column = private("id_hash")
        representatives = (
            self._groups(docs)
            .filter("leads")
            .select(col("node"), xxhash64("group_id"))
            .toDF(node_column, id_hash_column)
        )
        keyed_docs = docs.withColumns(
            {
                node_column: digest(text_bytes(self.text_column)),
                id_hash_column: xxhash64(self.id_column),
            }
        )
        return (
            keyed_docs.join(representatives, [node_column, id_hash_column], "left_semi")
            .dropDuplicates([node_column, id_hash_column])
            .drop(node_column, id_hash_column)
        )

    def _groups(self, docs: DataFrame) -> DataFrame:
        text = text_bytes(self.text_column)
        corpus = docs.select(
            digest(text).alias("node"),
            col(self.id_column).alias("id"),
            text.alias("text"),
        )
        compute_minhash = partial(_sample_tokens, shingle_words=self.shingle_words)
        signatures = with_struct_fields(
            corpus,
            sliced_udf(compute_minhash, "tokens binary, sketch binary", 256 * KIB)(
                "text"
            ),
        )
        nodes = checkpoint_and_cleanup(
            signatures.withColumn("n_bytes", length("text"))
            .groupBy("node")
            .agg(
                count("*").alias("copies"),
                F.min("id").alias("first_id"),
                *(first(name).alias(name) for name in ("n_bytes", "tokens", "sketch")),
            )
        )
        leaves = self._leaves(nodes.select("node", "tokens")).join(
            nodes.select("node", "copies", "sketch"), "node"
        )
        candidates = link_within_buckets(
            leaves,
            ["bucket"],
            partial(_make_sketch_predicate, threshold=self.threshold),
        )
        make_predicate = partial(
            _make_jaccard_predicate,
            threshold=self.threshold,
            shingle_words=self.shingle_words,
        )
        return describe_groups(
            nodes,
            link_within_buckets(
                _cluster_candidates(candidates, nodes, corpus),
                ["bucket"],
                make_predicate,
            ),
        )

    def _leaves(self, signatures: DataFrame) -> DataFrame:
        """Return each `node` with its leaf buckets across all repetitions, excluding singleton buckets."""
        paths = signatures.selectExpr(
            "*",
            f"explode(sequence(1L, {self.runs}L)) AS bucket",
            "bigint(NULL) AS size",
        )
        all_entries, all_leaves = [], []
        for depth in range(1, MAX_DEPTH + 1):
            # Most sets stop at the first level, so drop the tokens there. The rest rejoin them once and keep them.
            children = self._children(paths)
            entries = checkpoint_and_cleanup(
                children.drop("tokens") if depth == 1 else children
            )
            buckets = checkpoint_and_cleanup(
                entries.groupBy("bucket", "parent_size")
                .agg(count("*").alias("size"))
                .filter("size > 1")
            )
            # A bucket that retains most of its parent's sets contains near-duplicates, which splitting cannot separate.
            is_dense = coalesce(
                col("size") >= self.threshold * col("parent_size"), lit(False)
            )
            is_leaf = (
                (col("size") <= self.leaf_size) | is_dense | lit(depth == MAX_DEPTH)
            )
            all_entries.append(entries.select("bucket", "node"))
            all_leaves.append(
                buckets.filter(is_leaf).selectExpr(
                    "bucket", f"ceil(size / {_NODES_PER_PART}) AS parts"
                )
            )
            large_buckets = buckets.filter(~is_leaf).select("bucket", "size")
            if large_buckets.isEmpty():
                break
            paths = entries.join(large_buckets, "bucket")
            paths = paths.join(signatures, "node") if depth == 1 else paths
        leaves = reduce(DataFrame.union, all_leaves)
        filtered_entries, _ = split_by_bloom_filter(
            reduce(DataFrame.union, all_entries), leaves, ["bucket"]
        )
        return filtered_entries.join(leaves, "bucket")

    def _children(self, paths: DataFrame) -> DataFrame:
        """Extend each path with the set's tokens at the positions sampled for its bucket."""
        uniform_sample = pmod(xxhash64("bucket"), lit(1 << 20)) / (1 << 20)
        branches = explode(
            sequence(lit(1), F.floor(1 / self.threshold + uniform_sample))
        )
        position = pmod(xxhash64("bucket", "branch"), lit(TOKENS)).cast("int")
        child_bucket = xxhash64(
            "bucket", "branch", substring("tokens", 4 * position + 1, 4)
        )
        return paths.withColumn("branch", branches).select(
            "node",
            "tokens",
            child_bucket.alias("bucket"),
            col("size").alias("parent_size"),
        )


def required_repetitions(threshold: float, recall: float) -> int:
    """Return the repetitions needed for a pair at the threshold to share a full-depth path with probability `recall`."""
    min_branches = floor(1 / threshold)
    extra_branch_prob = 1 / threshold - min_branches
    miss_prob = 0.0
    for _ in range(MAX_DEPTH):
        branch_miss_prob = 1 - threshold * (1 - miss_prob)
        miss_prob = branch_miss_prob**min_branches * (
            1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
        )
    return ceil(log(1 - recall) / log(miss_prob)) if miss_prob else 1


def _cluster_candidates(
    candidates: DataFrame, nodes: DataFrame, corpus: DataFrame
) -> DataFrame:
    """Build a bucket for each cluster of candidate pairs, with one text per node."""
    members = checkpoint_and_cleanup(
        candidates.join(nodes, "node").selectExpr(
            "xxhash64(component) AS bucket",
            "node",
            "copies",
            "n_bytes",
            "xxhash64(first_id) AS id_hash",
        )
    )
    required_parts = greatest(
        count("*") / _NODES_PER_PART, F.sum("n_bytes") / _BYTES_PER_PART
    )
    part_counts = checkpoint_and_cleanup(
        members.groupBy("bucket").agg(
            least(F.ceil(required_parts), count("*")).alias("parts")
        )
    )
    # Include the id in the join key to avoid skew from large groups of exact duplicates.
    join_key = ["node", "id_hash"]
    texts, _ = split_by_bloom_filter(
        corpus.selectExpr("node", "xxhash64(id) AS id_hash", "text"), members, join_key
    )
    return texts.join(members.join(part_counts, "bucket"), join_key).dropDuplicates(
        join_key
    )


def _hash_shingles(texts: RaggedArray, shingle_words: int) -> RaggedArray:
    """Return the 64-bit hashes of each text's shingles, including duplicates."""
    words = lower_case_words(texts)
    counts = np.maximum(words.counts - shingle_words + 1, 1)
    lengths = np.repeat(np.minimum(words.counts, shingle_words), counts)
    return RaggedArray.by_lengths(
        mixed(words.hasher().of(concat_ranges(words.offsets[:-1], counts), lengths)),
        counts,
    )


def _sample_tokens(column: pa.Array, shingle_words: int) -> pa.Array:
    shingles = _hash_shingles(RaggedArray.of(column), shingle_words)
    hashes32 = shingles.values.astype(np.uint32)
    multipliers = hash_multipliers(TOKENS).astype(np.uint32)
    tokens = np.stack(
        [
            np.minimum.reduceat(hashes32 * multiplier, shingles.starts)
            for multiplier in multipliers
        ],
        axis=1,
    ).ravel()
    offsets = TOKENS * np.arange(len(shingles) + 1)
    sketch = tokens.astype(np.uint8)
    return as_struct(
        tokens=RaggedArray(tokens, offsets).to_binary(),
        sketch=RaggedArray(sketch, offsets).to_binary(),
    )


def _make_sketch_predicate(batch: pa.RecordBatch, threshold: float) -> PairPredicate:
    sketches = RaggedArray.of(batch["sketch"]).values.reshape(-1, TOKENS)
    min_matches = TOKENS * threshold - _SKETCH_MARGIN * sqrt(
        TOKENS * threshold * (1 - threshold)
    )

    def predicate(left: slice, right: slice) -> np.ndarray:
        matches = sketches[left, None] == sketches[None, right]
        return matches.view(np.uint8).sum(axis=2, dtype=np.uint8) >= min_matches

    return predicate


def _make_jaccard_predicate(
    batch: pa.RecordBatch, threshold: float, shingle_words: int
) -> PairPredicate:
    texts = RaggedArray.of(batch["text"])
    chunks = [
        _hash_shingles(texts[rows], shingle_words) for rows in texts.cuts(256 * KIB)
    ]
    shingles = RaggedArray.by_lengths(
        *map(np.concatenate, zip(*((chunk.values, chunk.lengths) for chunk in chunks)))
    )

    def predicate(left: slice, right: slice) -> np.ndarray:
        sizes, intersections = _count_intersections(shingles[left.start : right.stop])
        similarity = intersections / (sizes[:, None] + sizes[None, :] - intersections)
        return (
            similarity[: left.stop - left.start, right.start - left.start :]
            >= threshold
        )

    return predicate


def _count_intersections(shingles: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each set and the matrix of pairwise intersection sizes (valid off the diagonal only)."""
    num_sets = len(shingles)
    flat_indices = np.sort(
        np.unique(shingles.values, return_inverse=True)[1] * num_sets + shingles.rows
    )
    columns, rows = np.divmod(flat_indices[run_offsets(flat_indices)[:-1]], num_sets)
    doc_freqs = np.diff(run_offsets(columns))
    shared_postings = RaggedArray.by_lengths(
        rows[doc_freqs[columns] > 1], doc_freqs[doc_freqs > 1]
    )

    intersections = np.zeros((num_sets, num_sets))
    for start in range(0, len(shared_postings), _SHINGLES_PER_MATMUL):
        block = shared_postings[start : start + _SHINGLES_PER_MATMUL]
        incidence = np.zeros((num_sets, len(block)), np.float32)
        incidence[block.values, block.rows] = 1
        intersections += incidence @ incidence.T
    return np.bincount(rows, minlength=num_sets), intersections
