"""Size-bounded sharding by extendible hashing, using only built-in Spark expressions.

Based on Fagin, Nievergelt, Pippenger and Strong, 1979. A bucket holds the rows whose hash starts with its
prefix, and only a bucket over the byte limit is split on the next bit. As a corpus grows, a row therefore
moves to a different shard only if its shard splits.

A bucket's id is a leading 1 bit followed by its prefix: the root is 1, and b has the children 2b and 2b + 1.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    concat,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from lakeferry.llm.frames import (
    private,
    checkpoint_and_cleanup,
    text_bytes,
    left_join_as_struct,
)
from lakeferry.operators.running import with_row_number, offset_block

HASH_BITS = 62

# Number of hash bits resolved by each additional pass over the rows of oversized buckets.
_BITS_PER_PASS = 8


def assign_shards(
    docs: DataFrame,
    max_bytes: int = 64 * 1024 * 1024,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `n_bytes` (text size), `shard` ('s' followed by the prefix bits) and `depth` (prefix length).

    No shard exceeds `max_bytes` of text, unless it holds a single oversized text. The hash covers id and
    text, so duplicate texts and duplicate or null ids don't become hot keys. Rows with the same id and text
    have the same hash; if they exceed the limit, they fill overflow shards named PREFIX-1, PREFIX-2
    and so on. Null text counts as zero bytes. Empty input returns no rows.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be at least 1")
    text = text_bytes(text_column)
    path_column, size_column, entry_column, leaf_column = map(
        private, ("path", "size", "entry", "leaf")
    )
    hash_path = shiftrightunsigned(xxhash64(id_column, text), 64 - HASH_BITS).bitwiseOR(
        lit(1 << HASH_BITS)
    )
    hashed = docs.withColumns(
        {path_column: hash_path, size_column: length(text).cast("bigint")}
    )

    keys = checkpoint_and_cleanup(
        hashed.select(col(path_column).alias("path"), col(size_column).alias("n_bytes"))
    )
    total_bytes = keys.agg(F.sum("n_bytes")).first()[0] or 0
    slot_bits = (total_bytes // max_bytes).bit_length() + 2
    leaves = _leaves(keys, max_bytes, slot_bits)

    slot = _hash_prefix(col(path_column), lit(slot_bits))
    matching_leaf = F.filter(
        col(entry_column)["leaves"],
        lambda leaf: leaf["bucket"] == _hash_prefix(col(path_column), leaf["depth"]),
    )[0]
    sharded = left_join_as_struct(
        hashed,
        {"slot": slot},
        checkpoint_and_cleanup(_build_shard_directory(leaves, slot_bits)),
        entry_column,
    ).withColumn(leaf_column, matching_leaf)
    shard_name = concat(
        lit("s"), substring(F.bin(col(leaf_column)["bucket"]), 2, HASH_BITS)
    )
    sharded = sharded.withColumns(
        {
            "n_bytes": col(size_column),
            "shard": shard_name,
            "depth": col(leaf_column)["depth"],
        }
    )
    if not leaves.filter("overflows").isEmpty():
        overflows = col(leaf_column)["overflows"]
        sharded = sharded.filter(~overflows).union(
            _assign_overflow_shards(sharded.filter(overflows), max_bytes)
        )
    return sharded.drop(path_column, size_column, entry_column, leaf_column)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory, as one Parquet file per shard."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(output_dir)


def _hash_prefix(hash_path: Column, depth: Column) -> Column:
    return call_function("shiftright", hash_path, HASH_BITS - depth)


def _leaves(keys: DataFrame, max_bytes: int, initial_bits: int) -> DataFrame:
    """Return the leaf buckets. Each pass computes bucket sizes at several depths, and one is nearly always enough."""
    size_aggs = (F.sum("n_bytes").alias("n_bytes"), F.sum("n_rows").alias("n_rows"))
    range_aggs = (F.min("first").alias("first"), F.max("last").alias("last"))
    pending = keys.selectExpr(
        "path AS first", "path AS last", "n_bytes", "1L AS n_rows"
    )
    min_depth, max_depth, levels = 0, initial_bits, []
    while True:
        longest_prefix = _hash_prefix(col("first"), lit(max_depth))
        buckets = checkpoint_and_cleanup(
            pending.groupBy(longest_prefix.alias("finest"))
            .agg(*size_aggs, *range_aggs)
            .withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
            .groupBy("depth", _hash_prefix(col("first"), col("depth")).alias("bucket"))
            .agg(*size_aggs, *range_aggs)
            .withColumn(
                "splits", (col("n_bytes") > max_bytes) & (col("first") != col("last"))
            )
        )
        levels.append(buckets)
        buckets_to_split = buckets.filter(
            col("splits") & (col("depth") == max_depth)
        ).select("bucket")
        if buckets_to_split.isEmpty():
            break
        pending = checkpoint_and_cleanup(
            pending.join(buckets_to_split, longest_prefix == col("bucket"), "left_semi")
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + _BITS_PER_PASS, HASH_BITS)

    tree = reduce(DataFrame.union, levels).withColumn(
        "overflows", expr(f"n_bytes > {max_bytes} AND n_rows > 1")
    )
    unsplit_buckets = tree.filter("NOT splits")
    parents = unsplit_buckets.select(col("bucket").alias("parent"))
    return unsplit_buckets.join(
        parents, shiftright("bucket", 1) == col("parent"), "left_anti"
    )


def _build_shard_directory(leaves: DataFrame, slot_bits: int) -> DataFrame:
    """Map each occupied `slot` (a hash prefix of `slot_bits` bits) to its `leaves`.

    Several slots point to a shallow bucket. The few deeper buckets share a slot, so that a single
    deep split doesn't double the size of the directory.
    """
    slots = sequence(
        *(_hash_prefix(col(bound), lit(slot_bits)) for bound in ("first", "last"))
    )
    entries = leaves.select(
        explode(slots).alias("slot"),
        struct("bucket", "depth", "overflows").alias("leaf"),
    )
    return entries.groupBy("slot").agg(collect_list("leaf").alias("leaves"))


def _assign_overflow_shards(duplicates: DataFrame, max_bytes: int) -> DataFrame:
    """Split the duplicate rows of each oversized bucket into overflow shards, using block-wise row numbering."""
    temp_columns = [f"column_{i}" for i in range(len(duplicates.columns))]
    shard_column, size_column = (
        temp_columns[duplicates.columns.index(name)] for name in ("shard", "n_bytes")
    )
    rows = checkpoint_and_cleanup(
        duplicates.toDF(*temp_columns).withColumn("row", monotonically_increasing_id())
    )
    numbered = with_row_number(
        rows, "number", [shard_column], offset_block("row"), ["row"]
    )
    shard_name = expr(
        f"concat({shard_column}, '-', (number - 1) div greatest({max_bytes} div {size_column}, 1) + 1)"
    )
    return (
        numbered.withColumn(shard_column, shard_name)
        .select(*temp_columns)
        .toDF(*duplicates.columns)
    )
