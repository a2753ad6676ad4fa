import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeferry.llm import embeddings, queries
from lakeferry.llm.embeddings import group_near_vectors, learn_rotation
from tests.compare import assert_same_rows, rows, run_sql
from tests.llm.corpus import create_documents_df, collect_results, compute_component_ids

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_vector_at_cosine(vector, cosine, rng):
    """Return a random unit vector with the given cosine similarity to `vector`."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def brute_force_vector_groups(input_rows):
    def normalize_with_key(vector, label):
        values = np.array(vector or [], float)
        if label is None or not np.isfinite(values).all() or not values.any():
            return None
        values /= np.abs(values).max()
        return (label, len(values)), values / np.linalg.norm(values)

    normalized = [normalize_with_key(vector, label) for _, vector, label in input_rows]
    adjacency = [
        [
            j
            for j, b in enumerate(normalized)
            if i != j and a and b and a[0] == b[0] and a[1] @ b[1] >= 0.98
        ]
        for i, a in enumerate(normalized)
    ]
    ids = [row[0] for row in input_rows]
    return [
        (vec_id, len(neighbors), component_id, vec_id == component_id)
        for vec_id, neighbors, component_id in zip(
            ids, adjacency, compute_component_ids(ids, adjacency)
        )
    ]


def collect_vector_groups(spark, input_rows):
    return collect_results(
        group_near_vectors(create_documents_df(spark, input_rows, SCHEMA)),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )


def test_clusters_chains_and_edge_cases_match_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(embeddings, "_VECTORS_PER_PART", 8)
    rng = np.random.default_rng(1)
    center, chain_tail, *random_vectors = rng.standard_normal((200, 64))
    vectors = [
        *random_vectors,
        *(make_vector_at_cosine(center, 0.998, rng) for _ in range(50)),
        *[center] * 20,
        make_vector_at_cosine(random_vectors[0], 0.979, rng),
    ]
    vectors += [
        chain_tail := make_vector_at_cosine(chain_tail, 0.988, rng) for _ in range(12)
    ]
    input_rows = [(i, vector.tolist(), 1) for i, vector in enumerate(vectors)]
    duplicate = center.tolist()
    edge_cases = [
        None,
        [],
        [0.0] * 64,
        [0.0] * 64,
        duplicate[:63],
        (center * 1e200).tolist(),
        (center * 1e-200).tolist(),
        [2.0],
        [3.0],
    ]
    edge_cases += [
        [invalid_value, *duplicate[1:]]
        for invalid_value in (None, float("nan"), float("inf"))
        for _ in range(2)
    ]
    input_rows += [(1000 + i, vector, 1) for i, vector in enumerate(edge_cases)]
    input_rows += [
        (2000, duplicate, None),
        (2001, duplicate, None),
        (2002, duplicate, 2),
        (None, duplicate, 1),
        input_rows[5],
        (None, None, None),
    ]
    assert_same_rows(
        collect_vector_groups(spark, input_rows), brute_force_vector_groups(input_rows)
    )


@pytest.mark.parametrize(("width", "offset"), [(64, 0.0), (300, 0.8), (16, 0.0)])
def test_recall_of_pairs_just_above_the_threshold(spark, width, offset):
    rng = np.random.default_rng(width)
    base_vectors = rng.standard_normal((300, width)) + offset
    vectors = [
        *base_vectors,
        *(make_vector_at_cosine(vector, 0.9801, rng) for vector in base_vectors),
    ]
    input_rows = [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)]
    actual = sorted(collect_vector_groups(spark, input_rows))
    expected = brute_force_vector_groups(input_rows)
    assert all(got[1] <= want[1] for got, want in zip(actual, expected, strict=True))
    assert sum(row[1] for row in actual) >= 0.99 * sum(row[1] for row in expected)


def test_learned_rotation_reduces_quantization_error_and_keeps_bits_balanced():
    points = np.random.default_rng(2).standard_normal((2000, 16)) * np.linspace(
        0.2, 2, 16
    )
    baseline, learned = (
        points @ learn_rotation(points, 0, iterations) for iterations in (0, 20)
    )
    assert (
        np.square(np.sign(learned) - learned).sum()
        < np.square(np.sign(baseline) - baseline).sum()
    )
    assert np.abs((learned > 0).mean(axis=0) - 0.5).max() < 0.06


def test_empty_input_returns_no_rows(spark):
    assert collect_vector_groups(spark, []) == []


def test_near_duplicate_vectors_matches_reference_sql(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = [
        make_vector_at_cosine(center, 0.997, rng).tolist()
        for center in rng.standard_normal((30, 64))
        for _ in range(5)
    ]
    vectors += [None, [0.0] * 64]
    columns = {
        "vec_id": range(len(vectors)),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        "label": [i % 2 for i in range(len(vectors))],
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    expected = rows(run_sql(str(tmp_path), queries.NEAR_DUPLICATE_VECTORS_SQL))
    assert_same_rows(queries.near_duplicate_vectors(spark, str(tmp_path)), expected)
