import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lpad, octet_length, xxhash64

from lakeferry.llm import queries
from lakeferry.llm.sharding import assign_shards, write_shards
from tests.compare import assert_same_rows, list_data_files, get_query_plan, rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_results,
    get_sample_dir,
    read_sample_rows,
)


def brute_force_shards(entries, max_bytes, prefix=""):
    """Recursively split (doc_id, size, hash bits) entries by hash prefix into (doc_id, size, shard, depth) rows."""
    if (
        sum(size for _, size, _ in entries) <= max_bytes
        or len({bits for *_, bits in entries}) == 1
    ):
        return [
            (doc_id, size, f"s{prefix}", len(prefix)) for doc_id, size, _ in entries
        ]
    children = (
        (
            child_prefix,
            [entry for entry in entries if entry[2].startswith(child_prefix)],
        )
        for child_prefix in (prefix + b for b in "01")
    )
    return [
        row
        for child_prefix, child_entries in children
        for row in brute_force_shards(child_entries, max_bytes, child_prefix)
    ]


def collect_shards(docs_df, max_bytes):
    return collect_results(
        assign_shards(docs_df, max_bytes), "doc_id", "n_bytes", "shard", "depth"
    )


@pytest.mark.parametrize("limit", [900, 30_000])
def test_only_oversized_buckets_are_split(spark, as_if_large, limit):
    input_rows = [
        (i, generate_text(i % 200, 1 + i % 200)) for i in range(600)
    ] + make_edge_case_rows()
    docs_df = create_documents_df(spark, input_rows)
    text_col = coalesce("text", lit(""))
    hashed_df = docs_df.select(
        "doc_id",
        octet_length(text_col),
        lpad(F.bin(xxhash64("doc_id", text_col)), 64, "0"),
    )
    assert_same_rows(
        collect_shards(docs_df, limit), brute_force_shards(rows(hashed_df), limit)
    )


def test_shard_prefixes_are_stable_as_corpus_grows(spark):
    input_rows = [(i, generate_text(i, 20)) for i in range(400)]
    before, after = (
        {
            row[0]: row[2]
            for row in collect_shards(
                create_documents_df(spark, input_rows[:end]), 3000
            )
        }
        for end in (300, 400)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert set(before.values()) & set(after.values())


def test_splits_duplicates_into_overflow_shards_and_writes_one_file_per_shard(
    spark, tmp_path
):
    input_rows = (
        [(1, "x" * 30)] * 25
        + [(None, "y" * 150)] * 2
        + [(i, "z" * 10) for i in range(2, 30)]
    )
    sharded_df = assign_shards(create_documents_df(spark, input_rows), 100)
    actual = collect_results(sharded_df, "shard", "n_bytes")
    shard_sizes = Counter(shard for shard, size in actual for _ in range(size))
    assert len(actual) == len(input_rows) and sorted(
        size for size in shard_sizes.values() if size > 100
    ) == [150, 150]
    assert sum("-" in shard for shard in shard_sizes) == 9 + 2

    write_shards(sharded_df, str(tmp_path / "shards"))
    assert sorted(
        path.parent.name for path in list_data_files(tmp_path / "shards")
    ) == sorted(f"shard={s}" for s in shard_sizes)


def test_empty_input_returns_no_rows(spark):
    assert collect_shards(create_documents_df(spark, []), 100) == []


def test_report_uses_no_python_udfs(spark):
    report_df = queries.document_shards(spark, get_sample_dir())
    assert not re.search("Python|Arrow|Pandas", get_query_plan(report_df))
    assert_same_rows(
        report_df,
        [(doc_id, len(text.encode()), "s", 0) for doc_id, text in read_sample_rows()],
    )


def test_report_reads_shard_files_containing_document_text(spark):
    (shard_path,) = queries.document_shards(spark, get_sample_dir()).inputFiles()
    assert "/shard=s/" in shard_path
    assert_same_rows(
        spark.read.parquet(shard_path).select("doc_id", "text"), read_sample_rows()
    )


def test_report_on_empty_input_produces_no_rows_or_shards(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        rows(queries.document_shards(spark, str(tmp_path), str(tmp_path / "shards")))
        == []
    )
    assert not list((tmp_path / "shards").glob("shard=*"))
