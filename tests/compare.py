"""Helpers for reading results and comparing them regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def records(df: DataFrame) -> list[SimpleNamespace]:
    return [SimpleNamespace(**row) for row in df.toArrow().to_pylist()]


def read_stored_rows(data_dir: str, table: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))


def get_query_plan(df: DataFrame) -> str:
    """Return the query plan as printed by `explain("formatted")`."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_bytes_read(spark: SparkSession) -> int:
    """Return the cumulative number of bytes a local session has read from files."""
    return (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        .get("file")
        .getLong("bytesRead")
    )


def list_data_files(directory: str | Path) -> list[Path]:
    """List data files recursively, skipping files and directories whose names start with `_` or `.`."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return sorted(
        path
        for path in files
        if not any(part[0] in "_." for part in path.relative_to(directory).parts)
    )


def snapshot_files(directory: str | Path) -> dict[Path, int]:
    """Map every file under a directory, including hidden files, to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def count_rows_in_new_files(directory: str | Path, snapshot: dict[Path, int]) -> int:
    """Count the rows in Parquet files added since the snapshot."""
    new_files = snapshot_files(directory).keys() - snapshot
    return sum(
        pq.read_metadata(path).num_rows
        for path in new_files
        if path.suffix == ".parquet"
    )


def read_data_lines(directory: str | Path) -> list[str]:
    return [
        line
        for path in list_data_files(directory)
        for line in path.read_bytes().decode().split("\n")[:-1]
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    actual_rows = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-15)
    return got == want and type(got) is type(want)


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    )
