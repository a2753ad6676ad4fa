"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    floor,
    lit,
    log2,
    lpad,
    octet_length,
    pmod,
    shiftright,
    struct,
    unhex,
    xxhash64,
)

from lakeferry.operators.reuse import materialize

# By default, Spark sizes Arrow batches for short rows and won't split a skewed join key if the next step groups by it.
CORPUS_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_MAX_FILTER_WORDS = 1 << 21

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def apply_corpus_defaults(spark: SparkSession) -> SparkSession:
    """Apply `CORPUS_DEFAULTS` for any config the user has not set. These settings do not affect results."""
    for key, value in CORPUS_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and, unless configured otherwise, delete upstream shuffle files eagerly."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_KEY)


def text_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def total_bytes(docs: DataFrame, column: str) -> int:
    return docs.agg(F.sum(octet_length(column))).first()[0] or 0


def digest(*values: Column) -> Column:
    """Return a 128-bit hash of the values. A 64-bit hash would collide across billions of rows."""
    halves = (lpad(F.hex(xxhash64(lit(seed), *values)), 16, "0") for seed in (0, 1))
    return unhex(concat(*halves))


def document_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Return join keys that distinguish documents with duplicate or null ids and avoid skew from duplicate texts."""
    return {
        "id_hash": xxhash64(id_column),
        "text_hash": xxhash64(text_bytes(text_column)),
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def private(label: str) -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{label}_{uuid.uuid4().hex[:12]}"


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names."""
    name = private("record")
    df = df.withColumn(name, struct_column)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def left_join_as_struct(
    df: DataFrame, keys: Mapping[str, Column], lookup_df: DataFrame, name: str
) -> DataFrame:
    """Left join `lookup_df` on `keys`, adding its non-key columns as the struct `name` (null for unmatched rows)."""
    key_aliases = {key: private(key) for key in keys}
    value_struct = struct(
        *(column for column in lookup_df.columns if column not in keys)
    )
    right_df = lookup_df.select(
        *(col(key).alias(key_aliases[key]) for key in keys), value_struct.alias(name)
    )
    left_df = df.withColumns({key_aliases[key]: value for key, value in keys.items()})
    return left_df.join(right_df, list(key_aliases.values()), "left").drop(
        *key_aliases.values()
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose keys may be in `lookup_df` and definite non-matches, which can then skip a shuffle.

    The keys are hashed into a broadcast bitset of at most 16 MB. Saturation only raises the false positive rate.
    """
    key_hash = xxhash64(*keys)
    word_column = private("word")
    bits_column = private("bits")
    num_words = lit(min(lookup_df.count() + 1, _MAX_FILTER_WORDS))
    word_index = pmod(shiftright(key_hash, 6), num_words)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitset_df = broadcast(
        lookup_df.groupBy(word_index.alias(word_column)).agg(
            bit_or(bit_mask).alias(bits_column)
        )
    )
    is_set = (word_index == col(word_column)) & (
        bit_mask.bitwiseAND(col(bits_column)) != 0
    )
    return df.join(bitset_df, is_set, "left_semi"), df.join(
        bitset_df, is_set, "left_anti"
    )


def most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows, keeping those whose count `n` exceeds a threshold.

    The threshold comes from a histogram of a few hundred buckets, which avoids a global sort and tie-breaking.
    """
    bucket = floor(log2("n") * 8)
    running_total = 0
    for bucket_id, row_count in sorted(
        counts_df.groupBy(bucket).count().collect(), reverse=True
    ):
        running_total += row_count
        if running_total > limit:
            return counts_df.filter(bucket > bucket_id)
    return counts_df
