"""Helpers that avoid recomputation: caching, materialization and single evaluation of expressions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from lakeferry.session import get_shuffle_partitions
from lakeferry.storage.files import new_work_folder


def with_computed(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines a plain projection into every filter that references it, which would parse the
    same text repeatedly. It doesn't inline through generators, and this one yields exactly one row.
    """
    record = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", inline(array(record)))


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint directory and read them back.

    This truncates lineage in a way that survives executor loss. It also helps when joining to an
    aggregate: Spark knows its actual size and broadcasts it only below the session's threshold.
    Above that, both sides are plain shuffles, so adaptive query execution can split skewed partitions.
    """
    spark = rows.sparkSession
    path = new_work_folder(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitioned(rows: DataFrame, *columns: str) -> DataFrame:
    """Like `materialize`, but partition by the low-cardinality `columns` to enable partition pruning."""
    spark = rows.sparkSession
    path = new_work_folder(spark, "step")
    rows.write.partitionBy(*columns).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows for reuse within the context and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def order_deterministically(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition and sort by a unique key so that a seeded model doesn't depend on the input order."""
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *unique_key
    ).sortWithinPartitions(*unique_key)
