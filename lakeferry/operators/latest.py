"""Deduplicate to the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest record for each key, comparing the `order` columns in sequence with nulls lowest.

    Uses an aggregation rather than a window, so each task shuffles only one row per key, even for
    hot keys. If set, `count_as` names an extra column with the key's row count.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in order
    ]
    grouped = df.groupBy(*keys).agg(
        F.max(struct(*order, *value_columns)).alias("_row"), count("*").alias("_rows")
    )
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return grouped.select(
        *columns, *([col("_rows").alias(count_as)] if count_as else [])
    )
