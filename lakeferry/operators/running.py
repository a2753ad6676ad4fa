"""Running sums and maxima over groups that are too large for one task.

A window function shuffles a whole group to one task. These operators use a parallel prefix scan
instead: each group is split into ordered blocks, and each block is scanned independently, starting from
the aggregate of all preceding blocks. Only those aggregates, one row per block, go to a single task.

`block` must be non-decreasing in `order`. For offsets and timestamps it can be computed
arithmetically; for other orderings, `with_range_blocks` assigns balanced blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, lit, shiftright, spark_partition_id

from lakeferry.operators.reuse import materialize

Order = Sequence[Column | str]

OFFSET_BLOCK_BITS = 16


def offset_block(offset_column: str) -> Column:
    """Return the block ID of an offset, with 65,536 consecutive offsets per block."""
    return shiftright(offset_column, OFFSET_BLOCK_BITS)


def with_range_blocks(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition by `order` into blocks of roughly equal size and add the partition ID as `block`.

    Range boundaries come from sampling, so the result is materialized to keep the IDs stable downstream.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn("block", spark_partition_id())
    )


def running_sum(
    rows: DataFrame,
    values: Mapping[str, Column],
    keys: Sequence[str],
    block: Column,
    order: Order,
    prefix_rows: DataFrame | None = None,
) -> DataFrame:
    """Add the cumulative sum of each value within its group, including the current row.

    Block totals require a second pass over `rows`, or over `prefix_rows`, which may omit any group's last block.
    """
    return _scan(
        rows, values, keys, block, order, F.sum, Window.currentRow, prefix_rows
    )


def with_row_number(
    rows: DataFrame,
    output_column: str,
    keys: Sequence[str],
    block: Column,
    order: Order,
    prefix_rows: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. See `running_sum` for `prefix_rows`."""
    return running_sum(rows, {output_column: lit(1)}, keys, block, order, prefix_rows)


def with_preceding_max(
    rows: DataFrame,
    values: Mapping[str, Column],
    keys: Sequence[str],
    block: Column,
    order: Order,
) -> DataFrame:
    """Add the maximum non-null value over the group's preceding rows.

    For a struct that starts with the order columns, this is the nearest preceding non-null value.
    """
    return _scan(rows, values, keys, block, order, F.max, -1)


def _scan(
    rows: DataFrame,
    values: Mapping[str, Column],
    keys: Sequence[str],
    block: Column,
    order: Order,
    agg_func: Callable[[str], Column],
    frame_end: int,
    prefix_rows: DataFrame | None = None,
) -> DataFrame:
    block_rows = rows.withColumns({"_block": block, **values})
    agg_input = (
        block_rows
        if prefix_rows is None
        else prefix_rows.withColumns({"_block": block, **values})
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        agg_input.groupBy(*keys, "_block")
        .agg(*(agg_func(name).alias(name) for name in values))
        .withColumns(
            {
                "_carried": lit(True),
                **{name: agg_func(name).over(preceding_blocks) for name in values},
            }
        )
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(asc_nulls_last("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return (
        block_rows.unionByName(prefix_aggregates, allowMissingColumns=True)
        # Repartition explicitly: partitioning by the keys alone would also satisfy the window's required distribution.
        .repartition(*keys, "_block")
        .withColumns({name: agg_func(name).over(block_window) for name in values})
        .filter("_carried IS NULL")
        .drop("_block", "_carried")
    )
