"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from lakeferry.operators.reuse import materialize
from lakeferry.operators.running import running_sum, with_range_blocks


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return each group's distinct values with their count (`rows`) and cumulative count (`rows_through`).

    `group_rows` holds the group total, and `keys` must be non-null. This avoids Spark's built-in exact
    percentile, which holds all of a group's distinct values in one task's memory.
    """
    counts = with_range_blocks(
        df.groupBy(*keys, value_column).agg(count("*").alias("rows")),
        [*keys, value_column],
    )
    totals = materialize(counts.groupBy(*keys).agg(F.sum("rows").alias("group_rows")))
    cumulative = running_sum(
        counts, {"rows_through": col("rows")}, keys, col("block"), [value_column]
    )
    return cumulative.drop("block").join(totals, list(keys))


def percentiles(value_column: str, percents: Mapping[str, int]) -> list[Column]:
    """Build nearest-rank percentile aggregates over `cumulative_counts`, using rank ceil(n * percent / 100)."""
    return [
        F.min(
            when(
                expr(f"rows_through * 100 >= group_rows * {percent}"), col(value_column)
            )
        ).alias(name)
        for name, percent in percents.items()
    ]
