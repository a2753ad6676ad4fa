"""Compact and repartition bronze files without changing line contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    format_string,
    lit,
)

from lakeferry.contracts import Contract
from lakeferry.functions.paths import date_partition_path, relative_folder
from lakeferry.operators.conform import with_event_time
from lakeferry.operators.reuse import cached, materialize
from lakeferry.operators.running import with_row_number
from lakeferry.shop import SALES, filter_by_prefix
from lakeferry.sources.tables import read_table
from lakeferry.storage.bronze import line_origin
from lakeferry.storage.lake import Lake

LINES_PER_FILE = 100_000

# Maximum number of independent blocks used to assign row numbers within a folder.
_BLOCKS_PER_FOLDER = 16_384


def copy_objects(lines: DataFrame, lake: Lake, prefix: str = "") -> DataFrame:
    """Import another loader's objects unchanged. `lines` has object_path, line_no, line and landed_at columns."""
    expected_counts = lines.groupBy(relative_folder("object_path").alias("folder")).agg(
        count("*").alias("line_count")
    )
    return lake.bronze.rewrite(
        prefix, lines.withColumn("origin", line_origin(lines)), expected_counts
    )


def compact(
    lines: DataFrame, lake: Lake, prefix: str = "", lines_per_file: int = LINES_PER_FILE
) -> DataFrame:
    """Compact each folder into as few files as possible, overwriting everything under `prefix`.

    `lines` can come from another loader, as in `copy_objects`, or from the lake's own `numbered_lines`.
    Ingestion order is preserved, so silver tables are unaffected.
    """
    folder = relative_folder("object_path").alias("folder")
    objects = lines.groupBy("object_path").agg(count("*").alias("lines"))
    stats_before = objects.groupBy(folder).agg(
        count("*").alias("objects_before"), F.sum("lines").alias("line_count")
    )
    stats_before = materialize(stats_before)
    folder_lines = lines.select(folder, line_origin(lines).alias("origin"), "line")
    stats_after = lake.bronze.rewrite(
        prefix, _assign_output_files(folder_lines, lines_per_file), stats_before
    )
    return stats_before.select("folder", "objects_before").join(
        stats_after.withColumnRenamed("files", "files_after"), "folder"
    )


def refile(lines: DataFrame, lake: Lake, contract: Contract) -> DataFrame:
    """Repartition a dataset by event date. Lines without an event date stay in their current folder.

    `lines` accepts the same input as `compact`. Returns line and source object counts for each
    (from_folder, to_folder) pair.
    """
    dataset_lines = filter_by_prefix(lines, contract).select(
        "object_path", line_origin(lines).alias("origin"), "line"
    )
    dated_lines = with_event_time(dataset_lines, col("line"), contract.event_time)
    from_folder = relative_folder("object_path", contract.prefix)
    folder_columns = {
        "from_folder": from_folder,
        "to_folder": coalesce(date_partition_path("event_time"), from_folder),
    }
    target_folder = concat(lit(contract.prefix), "to_folder").alias("folder")
    with cached(
        dated_lines.withColumns(folder_columns).drop("event_time")
    ) as routed_lines:
        totals = count("*").alias("line_count"), count_distinct("object_path").alias(
            "objects"
        )
        move_counts = materialize(routed_lines.groupBy(*folder_columns).agg(*totals))
        expected_counts = move_counts.groupBy(target_folder).agg(
            F.sum("line_count").alias("line_count")
        )
        output_lines = _assign_output_files(
            routed_lines.select(target_folder, "origin", "line"), LINES_PER_FILE
        )
        lake.bronze.rewrite(contract.prefix, output_lines, expected_counts)
    return move_counts.selectExpr(
        *folder_columns, "line_count", "objects", "from_folder != to_folder AS moved"
    )


def _assign_output_files(lines: DataFrame, lines_per_file: int) -> DataFrame:
    """Assign each line an output `object_path` within its `folder`. Large folders are numbered in parallel."""
    block = expr(
        f"pmod(xxhash64(origin.object_path, shiftright(origin.line_no, 10)), {_BLOCKS_PER_FOLDER})"
    )
    # A total ordering keeps file assignment deterministic across task retries.
    numbered = with_row_number(lines, "position", ["folder"], block, ["origin", "line"])
    file_name = format_string(
        "part-%06d.jsonl", expr(f"(position - 1) div {lines_per_file}")
    )
    return numbered.select(
        concat("folder", file_name).alias("object_path"), "origin", "line"
    )


def bronze_compaction(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compact small bronze files and return each folder's file counts before and after."""
    return compact(read_table(spark, data_dir, "bronze_lines"), Lake(spark, lake_dir))


def bronze_refile_by_event_date(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Move sales lines partitioned by their batch's last date into their invoice date partitions."""
    return refile(
        read_table(spark, data_dir, "bronze_lines"), Lake(spark, lake_dir), SALES
    )
