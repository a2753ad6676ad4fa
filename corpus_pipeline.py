"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as Parquet and read
back as the next stage's `docs`. All stages except the last preserve the input columns. Every stage
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from lakeferry.llm.chosen_path import ChosenPathJoin
from lakeferry.llm.frames import checkpoint_and_cleanup, apply_corpus_defaults
from lakeferry.llm.language import keep_known_languages, train_language_filters
from lakeferry.llm.packing import pack_documents
from lakeferry.llm.queries import read_corpus
from lakeferry.llm.repeats import remove_duplicate_substrings
from lakeferry.llm.tokenizer import Vocabulary


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language filters on the corpus's own labels and drop documents that match no known language.

    Rows whose text is null or has no letters are dropped. Null labels, null IDs and duplicate rows are allowed.
    """
    apply_corpus_defaults(spark)
    return keep_known_languages(docs, train_language_filters(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 0.8 Jaccard similarity on five-word shingles, keeping the smallest ID per cluster.

    Exact duplicates form one cluster, as do all texts without words. Null IDs sort last.
    """
    apply_corpus_defaults(spark)
    return ChosenPathJoin(threshold=0.8, shingle_words=5).deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 or more bytes that occur in an earlier document, and drop documents left empty.

    Multi-byte characters are never split, and `n_chars` is recomputed. Rows with a null text or ID keep their text.
    """
    apply_corpus_defaults(spark)
    deduplicated_df = remove_duplicate_substrings(docs, min_bytes=50)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 2048-token sequences, returning one row per chunk with its token IDs.

    Every row is packed; a null text yields only the end-of-text token. Only `doc_id` and `text` are read.
    """
    apply_corpus_defaults(spark)
    return pack_documents(docs, Vocabulary.from_file(), capacity=2048).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", filter_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a data directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_and_cleanup(stage(spark, docs, sf_dir))
    return docs
