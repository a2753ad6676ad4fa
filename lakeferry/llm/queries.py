"""Report queries that apply each corpus operator to a full table in a data directory.

`documents` has doc_id, text and lang; `embeddings` has vec_id, embedding and label.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from lakeferry.llm import bpe
from lakeferry.llm.chosen_path import ChosenPathJoin
from lakeferry.llm.context_mixing import train_context_model, score_texts
from lakeferry.llm.embeddings import group_near_vectors
from lakeferry.llm.frames import apply_corpus_defaults
from lakeferry.llm.language import identify_languages, train_language_filters
from lakeferry.llm.license_templates import BASE_PHRASES
from lakeferry.llm.licenses import scan_licenses
from lakeferry.llm.packing import pack_documents
from lakeferry.llm.repeats import find_duplicate_substrings
from lakeferry.llm.sharding import assign_shards, write_shards
from lakeferry.llm.tokenizer import Vocabulary
from lakeferry.llm.unigrams import score_unigrams
from lakeferry.storage.files import new_work_folder

# DuckDB reference query that computes the result of `near_duplicate_vectors` by comparing all pairs.
NEAR_DUPLICATE_VECTORS_SQL = (
    files(__package__) / "near_duplicate_vectors.sql"
).read_text(encoding="utf-8")


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return apply_corpus_defaults(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold held out from training, or null if it has no id."""
    return crc32(col("doc_id").cast("string")) % num_folds == 0


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing every 50-byte substring found in an earlier document."""
    return find_duplicate_substrings(read_corpus(spark, data_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    grouped = ChosenPathJoin(threshold=0.8, shingle_words=5).group(
        read_corpus(spark, data_dir)
    )
    return grouped.selectExpr(
        "doc_id", "group_id AS class_id", "n_links", "doc_id <=> group_id AS kept"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings within each label, using a cosine similarity threshold of 0.98."""
    grouped = group_near_vectors(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.98
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on 80% of the documents."""
    docs = read_corpus(spark, data_dir)
    held_out = is_held_out(5)
    predictions = identify_languages(
        docs, train_language_filters(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match positions for the three base licenses, and the labels of all matched licenses."""
    base_matches = F.filter(
        "licenses", lambda span: span["template"] < len(BASE_PHRASES)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(col("licenses")["label"]).alias("labels"),
        coalesce(array_max("licenses.similarity"), lit(0.0)).alias("score"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences, and list the pieces with a checksum of their token ids."""
    pieces = pack_documents(
        read_corpus(spark, data_dir),
        Vocabulary.from_file(tokenizer_file),
        capacity=2048,
        end_id=1,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def document_shards(
    spark: SparkSession, data_dir: str, shards_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards of at most 64 MiB of text, and read back the shard assignments.

    `shards_dir` must not exist yet; it defaults to a new directory under the shared checkpoint directory.
    """
    sharded = assign_shards(read_corpus(spark, data_dir), max_bytes=64 * 1024 * 1024)
    output_dir = shards_dir or new_work_folder(spark, "shards")
    write_shards(sharded, output_dir)
    return (
        spark.read.schema(sharded.schema)
        .parquet(output_dir)
        .select("doc_id", "n_bytes", "shard", "depth")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a context-mixing model and a unigram baseline, trained on 90% of the documents."""
    docs = read_corpus(spark, data_dir)
    held_out = is_held_out(10)
    train_docs = docs.filter(~held_out)
    scored = score_unigrams(
        score_texts(docs, train_context_model(train_docs)), train_docs
    )
    count_columns = ("n_tokens", "n_known", "train_tokens")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        *count_columns,
        "base_score",
        "score",
        "bits_per_byte",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report checksums of the token ids and the decoded text."""
    vocabulary = Vocabulary.from_file(tokenizer_file)
    encoded = bpe.encode(read_corpus(spark, data_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        "ids",
    )
    decoded = bpe.decode(encoded, vocabulary)
    return decoded.select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )
