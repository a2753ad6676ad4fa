"""Convert small Python values to Spark literals, predicates and DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, datetime
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal(value: datetime | int) -> Column:
    """Create a literal column. Datetimes become timestamp_ntz to avoid the local timezone conversion in `lit`."""
    return (
        lit(value.isoformat()).cast("timestamp_ntz")
        if isinstance(value, datetime)
        else lit(value)
    )


def is_on_days(timestamp_column: str, days: Collection[date]) -> Column:
    """Check whether a timestamp falls on any of `days`, merging consecutive days into ranges for predicate pushdown."""
    ordinals = sorted(day.toordinal() for day in days)
    consecutive_runs = (
        [day for _, day in run]
        for _, run in groupby(enumerate(ordinals), lambda entry: entry[1] - entry[0])
    )
    date_ranges = (
        (date.fromordinal(run[0]), date.fromordinal(run[-1]))
        for run in consecutive_runs
    )
    predicates = (
        f"{timestamp_column} BETWEEN TIMESTAMP_NTZ'{start}' AND TIMESTAMP_NTZ'{end} 23:59:59.999999'"
        for start, end in date_ranges
    )
    return expr(" OR ".join(predicates) or "false")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a run report, via Arrow so that reading it needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
