"""Read text files whole or line by line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    url_decode,
    when,
)

from lakeferry.operators.running import with_row_number
from lakeferry.storage.files import Folder

OBJECT_LINE_SCHEMA = "object_path string, line string, landed_at timestamp_ntz, object_bytes bigint, split_start bigint"

# Matches up to the next unquoted line feed. A quote only opens a quoted section at the start of a field.
_CSV_RECORD = r'(?!\z)((?:(?<![\w ])"[^"]*+"|[^"\n]++|")*+)\n?'


def percent_decoded(path: Column) -> Column:
    return when(
        path.contains("%"), url_decode(replace(path, lit("+"), lit("%2B")))
    ).otherwise(path)


def read_objects(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """Recursively read the lines of all files in `folder`. `object_path` is `prefix` plus the relative path.

    If the directory is a streaming sink, only committed files are read.
    """
    relative_path = expr(
        f"substring(_metadata.file_path, {len(Folder(spark, folder).uri()) + 1})"
    )
    path = concat(lit(prefix), percent_decoded(relative_path))
    return _select_line_columns(
        spark.read.option("recursiveFileLookup", "true").text(folder, lineSep="\n"),
        path,
    )


def read_file_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read files matching a glob as file_name, line_no (1-based) and line. Carriage returns are preserved."""
    lines = _select_line_columns(
        spark.read.text(pattern, lineSep="\n"),
        percent_decoded(col("_metadata.file_path")),
    )
    return with_line_numbers(lines).selectExpr(
        "object_path AS file_name", "line_no", "line"
    )


def read_whole_files(
    spark: SparkSession, pattern: str, streaming: bool = False
) -> DataFrame:
    """Read files matching a glob as file_path, modified_at and content, optionally streaming them as they arrive."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(pattern, wholetext=True).select(
        percent_decoded(col("_metadata.file_path")).alias("file_path"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("modified_at"),
        col("value").alias("content"),
    )


def read_multiline_records(spark: SparkSession, pattern: str) -> DataFrame:
    """Read CSV files with line breaks in quoted fields. Like `read_file_lines`, but each `line` is a full record.

    Record boundaries can only be found by parsing from the start of the file, so these files are not splittable.
    """
    records = regexp_extract_all("content", lit(_CSV_RECORD), 1)
    exploded = read_whole_files(spark, pattern).select(
        "file_path", posexplode(records).alias("position", "line")
    )
    return exploded.selectExpr(
        "file_path AS file_name", "position + 1L AS line_no", "line"
    )


def with_line_numbers(
    lines: DataFrame,
    *extra_columns: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Number the lines of a raw file scan, returning object_path, line_no, line, landed_at and `extra_columns`.

    Large files stay partitioned by input split. Only files large enough to be split are scanned a second
    time, to count the lines per split. `prepare` may add columns or filter out entire objects before the shuffle.
    """
    prepared_lines = prepare(
        lines.withColumn("read_order", monotonically_increasing_id())
    )
    large_file_lines = lines.filter(
        col("object_bytes") > _get_min_split_bytes(lines.sparkSession)
    )
    numbered_lines = with_row_number(
        prepared_lines,
        "line_no",
        ["object_path"],
        col("split_start"),
        ["read_order"],
        large_file_lines,
    )
    return numbered_lines.select(
        "object_path", "line_no", "line", "landed_at", *extra_columns
    )


def _get_min_split_bytes(spark: SparkSession) -> int:
    """Return the file size up to which Spark always uses a single split, regardless of core count."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    return min(sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes())


def _select_line_columns(scan: DataFrame, path: Column) -> DataFrame:
    return scan.select(
        path.alias("object_path"),
        expr("value AS line"),
        expr("CAST(_metadata.file_modification_time AS timestamp_ntz) AS landed_at"),
        expr("_metadata.file_size AS object_bytes"),
        expr("_metadata.file_block_start AS split_start"),
    )
