"""Near-duplicate vector detection using iterative quantization (ITQ) and multi-index Hamming search.

Each vector is converted to a balanced binary code using rotations that align the centred vectors with the
vertices of a hypercube (Gong and Lazebnik, "Iterative quantization", 2011). The code is split into substrings,
each the key of one hash table (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
hashing", 2012). Vectors that share a substring and are close in Hamming distance are reranked by exact cosine similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import asin, ceil, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    lit,
    pmod,
    posexplode,
    size,
    when,
    xxhash64,
)

from lakeferry.llm.batches import sliced_udf
from lakeferry.llm.frames import (
    digest,
    private,
    checkpoint_and_cleanup,
    left_join_as_struct,
)
from lakeferry.llm.links import PairPredicate, describe_groups, link_within_buckets
from lakeferry.llm.ragged import RaggedArray, concat_ranges

ROTATION_BITS = 64

_ITERATIONS = 20
_VECTORS_PER_PART = 256

# Centring magnifies the angles between unit vectors, by an unbounded factor as the centre's norm approaches 1.
_MAX_CENTRE_NORM = 0.5


def group_near_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    *,
    recall: float = 0.999,
    sample_size: int = 5000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Link vectors with the same label whose cosine similarity, in double precision, is at least `threshold`.

    Adds `n_links` (number of other rows linked directly), `component_id` (smallest id in the connected component)
    and `kept` (whether the row's id equals `component_id`). The index is trained on at most `sample_size` distinct
    vectors, but every vector is indexed. There are no false positives, and enough hash tables are used to find a
    pair exactly at the threshold with probability about `recall`.

    A row is never linked if its label is null or its vector is null, empty, all zeros or has a null or non-finite value.
    Vectors of different dimensions are never linked. Duplicate rows link to each other and get the same result.
    Null ids sort last. Empty input returns no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    row_id = col(id_column)
    vector = col(vector_column)
    label = col(label_column)
    node = when(label.isNotNull() & _is_finite_nonzero(vector), digest(label, vector))
    blocking_key = xxhash64(label, size(vector))
    keyed_vectors = vectors.select(node, row_id, vector, blocking_key).toDF(
        "node", "id", "vector", "family"
    )
    nodes = checkpoint_and_cleanup(
        keyed_vectors.filter("node IS NOT NULL")
        .groupBy("node", "family")
        .agg(
            count("*").alias("copies"),
            F.min("id").alias("first_id"),
            first("vector").alias("vector"),
        )
    )

    num_vectors = nodes.count()
    sampled_nodes = nodes.filter(
        pmod(xxhash64("node"), lit(max(num_vectors, 1))) < sample_size
    )
    sample = (
        sampled_nodes.orderBy("node")
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
        .combine_chunks()
    )
    index = HammingIndex.fit(RaggedArray.of(sample), num_vectors, threshold, recall)
    links = link_within_buckets(
        _build_buckets(nodes, index),
        ["family", "table", "key"],
        partial(_make_cosine_predicate, index=index),
    )

    group_column = private("group")
    group = col(group_column)
    component_id = coalesce(group["group_id"], row_id)
    output_columns = {
        "n_links": coalesce(group["n_links"], lit(0)),
        "component_id": component_id,
        "kept": row_id.eqNullSafe(component_id),
    }
    return (
        left_join_as_struct(
            vectors, {"node": node}, describe_groups(nodes, links), group_column
        )
        .withColumns(output_columns)
        .drop(group_column)
    )


@dataclass(frozen=True)
class HammingIndex:
    """Binary codes with `key_bits` bits per hash table; pairs at `threshold` are almost always within Hamming `radius`."""

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    radius: float
    threshold: float

    @classmethod
    def fit(
        cls, sample: RaggedArray, num_vectors: int, threshold: float, recall: float
    ) -> HammingIndex:
        """Fit an index for `num_vectors` vectors. Key length grows with that number to keep random collisions rare."""
        width = int(np.median(sample.lengths)) if len(sample) else 1
        points = _to_unit_vectors(sample, max(width, ROTATION_BITS))
        centre = points.sum(axis=0) / max(len(points), 1)
        centre *= _MAX_CENTRE_NORM / max(np.linalg.norm(centre), _MAX_CENTRE_NORM)
        points -= centre

        # Two vectors differ in a given bit with probability angle / pi, where the angle is measured from the centre.
        half_chord = sqrt((1 - threshold) / 2) / (1 - np.linalg.norm(centre))
        flip_prob = min(2 * asin(min(half_chord, 1)) / pi, 0.5)
        key_bits = min(
            max(16, num_vectors.bit_length() + 3),
            int(log(0.02) / log(1 - flip_prob)),
            62,
        )
        num_tables = ceil(log(1 - recall) / log(1 - (1 - flip_prob) ** key_bits))
        code_bits = num_tables * key_bits

        principal_axes = np.linalg.eigh(points.T @ points)[1][:, -ROTATION_BITS:]
        rotations = [
            learn_rotation(points @ principal_axes, seed)
            for seed in range(ceil(code_bits / ROTATION_BITS))
        ]
        radius = code_bits * flip_prob + 6 * sqrt(
            code_bits * flip_prob * (1 - flip_prob)
        )
        return cls(
            centre,
            principal_axes @ np.hstack(rotations)[:, :code_bits],
            key_bits,
            radius,
            threshold,
        )

    def keys(self, column: pa.Array) -> pa.Array:
        """Return each vector's binary code, split into one key per hash table."""
        signs = (
            _to_unit_vectors(RaggedArray.of(column), len(self.centre)) - self.centre
        ) @ self.projection > 0
        keys = signs.reshape(len(signs), -1, self.key_bits) @ (
            1 << np.arange(self.key_bits)
        )
        return RaggedArray(
            keys.ravel(), keys.shape[1] * np.arange(len(keys) + 1)
        ).to_lists()


def learn_rotation(
    points: np.ndarray, seed: int, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Learn an ITQ rotation from a random start by alternating sign quantization and orthogonal Procrustes updates."""
    width = points.shape[1]
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((width, width))
    )[0]
    for _ in range(iterations):
        u, _, vh = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vh
    return rotation


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _build_buckets(nodes: DataFrame, index: HammingIndex) -> DataFrame:
    """Return all hash table entries with their vectors. Singleton buckets are dropped before joining the wide columns."""
    codes = checkpoint_and_cleanup(
        nodes.select(
            "node",
            "family",
            sliced_udf(index.keys, "array<bigint>")("vector").alias("code"),
        )
    )
    entries = codes.select("node", "family", posexplode("code").alias("table", "key"))
    shared_buckets = (
        entries.groupBy("family", "table", "key").count().filter("count > 1")
    )
    part_counts = checkpoint_and_cleanup(
        shared_buckets.selectExpr(
            "family", "table", "key", f"ceil(count / {_VECTORS_PER_PART}) AS parts"
        )
    )
    return (
        entries.join(part_counts, ["family", "table", "key"])
        .join(codes.select("node", "code"), "node")
        .join(nodes.select("node", "copies", "vector"), "node")
    )


def _rescale_vectors(vectors: RaggedArray) -> RaggedArray:
    """Cast vectors to double precision and scale each by a power of two so that squaring cannot overflow."""
    values = vectors.values.astype(np.float64)
    exponents = np.frexp(np.maximum.reduceat(np.abs(values), vectors.starts))[1]
    return RaggedArray(np.ldexp(values, -exponents[vectors.rows]), vectors.offsets)


def _norms(vectors: RaggedArray) -> np.ndarray:
    return np.sqrt(np.add.reduceat(vectors.values**2, vectors.starts))


def _to_unit_vectors(vectors: RaggedArray, width: int) -> np.ndarray:
    """L2-normalize vectors and resize them to `width`: shorter ones are zero-padded, longer ones wrap around and sum."""
    vectors, rows = _rescale_vectors(vectors), vectors.rows
    resized = np.zeros(len(vectors) * width)
    np.add.at(
        resized,
        rows * width + concat_ranges(0, vectors.lengths) % width,
        vectors.values / _norms(vectors)[rows],
    )
    return resized.reshape(-1, width)


def _make_cosine_predicate(batch: pa.RecordBatch, index: HammingIndex) -> PairPredicate:
    vectors = _rescale_vectors(RaggedArray.of(batch["vector"]))
    table_ids = batch["table"].to_numpy()
    codes = RaggedArray.of(batch["code"]).values.reshape(len(batch), -1)
    norms = _norms(vectors)

    def predicate(left: slice, right: slice) -> np.ndarray:
        distances = np.bitwise_count(codes[left, None] ^ codes[None, right])
        # Count a pair that collides in several hash tables only in the first one.
        matches = distances[:, :, : table_ids[left.start]].all(axis=2) & (
            distances.sum(axis=2) <= index.radius
        )
        if matches.any():
            a, b = (
                vectors[side].values.reshape(side.stop - side.start, -1)
                for side in (left, right)
            )
            matches &= a @ b.T / np.outer(norms[left], norms[right]) >= index.threshold
        return matches

    return predicate
