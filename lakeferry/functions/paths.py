"""Path layout of bronze objects: PREFIX/year=YYYY/month=MM/day=DD/TIME-PARTITION-MIN-MAX-ID.jsonl."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    lit,
    regexp_extract,
    substr,
    substring_index,
)

DATE_PARTS = {"year": "yyyy", "month": "MM", "day": "dd"}

_OBJECT_NAME_PATTERN = r"(?s)\A[0-9]+-([0-9]+)-([0-9]+)-([0-9]+)-.*\.jsonl\z"


def date_partitions(timestamp: Column | str) -> dict[str, Column]:
    """Return the zero-padded year, month and day partition columns."""
    return {
        name: date_format(timestamp, pattern) for name, pattern in DATE_PARTS.items()
    }


def date_partition_path(timestamp: Column | str) -> Column:
    """Format a timestamp as the partition path 'year=YYYY/month=MM/day=DD/'."""
    return date_format(timestamp, "'year='yyyy'/month='MM'/day='dd'/'")


def object_name(
    timestamp: str, partition: str, min_offset: str, max_offset: str, *id_parts: Column
) -> Column:
    """Build the object key for one batch of a topic partition, relative to the dataset's prefix."""
    stem = concat_ws(
        "-",
        date_format(timestamp, "yyyyMMddHHmmss"),
        partition,
        min_offset,
        max_offset,
        *id_parts,
    )
    return concat(date_partition_path(timestamp), stem, lit(".jsonl"))


def relative_folder(path_col: str, prefix: str = "") -> Column:
    """Return the parent directory relative to `prefix`, including the trailing '/', or '' if there is none."""
    length = (
        F.length(path_col) - F.length(substring_index(path_col, "/", -1)) - len(prefix)
    )
    return substr(path_col, lit(len(prefix) + 1), length)


def parse_offset_range(path_col: str) -> dict[str, Column]:
    """Parse the topic partition and offset range from an object name. Return nulls if the name does not match."""
    file_name = substring_index(path_col, "/", -1)
    return {
        col_name: regexp_extract(file_name, _OBJECT_NAME_PATTERN, group).try_cast(
            "bigint"
        )
        for group, col_name in enumerate(
            ("partition_id", "min_offset", "max_offset"), start=1
        )
    }
