"""Versioned Parquet tables with atomic commits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeferry.errors import SourceError
from lakeferry.operators.latest import get_latest_records
from lakeferry.storage.files import Folder, rebalance_for_write, unique_name
from lakeferry.storage.journal import Journal

# Above this many data directories, the most recent ones are compacted into one.
MAX_FOLDERS = 32


class Table:
    """A Parquet table where each write creates a new directory and a commit lists the active directories.

    A job that fails before committing leaves the table unchanged, and a job can read the table it is
    about to overwrite. `notes` holds small metadata values committed together with the data, such as
    processed input offsets. `partition_by` applies Hive-style partitioning within each directory.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._journal = Journal(spark, f"{path}/_commits")

    def version(self) -> int:
        return self._journal.version()

    def exists(self) -> bool:
        return self.version() > 0

    def notes(self) -> dict:
        return self._journal.read().get("notes", {})

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at `version`, defaulting to the latest."""
        commit = self._journal.read(version)
        if not commit:
            raise SourceError(f"there is no table at {self.path}")
        return self._scan(commit, commit["folders"])

    def replace(self, rows: DataFrame, **notes: object) -> Table:
        """Overwrite the table with `rows`."""
        return self._commit(rows, notes, keep=False)

    def append(self, rows: DataFrame, **notes: object) -> Table:
        """Append `rows`. New columns are allowed and read as null for existing rows."""
        return self._commit(rows, notes, keep=True)

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        **notes: object,
    ) -> Table:
        """Upsert `rows`, keeping the latest record per key according to `order_by`.

        Uses merge-on-read: new rows are written without scanning existing data, and readers deduplicate by
        key. Cost is proportional to batch size, and duplicate or out-of-order batches give the same result.
        """
        return self._commit(
            get_latest_records(rows, keys, order_by),
            notes,
            keep=True,
            newest=[list(keys), list(order_by)],
        )

    def compact(self) -> Table:
        """Compact the table into a single directory, dropping rows superseded by merges."""
        version = self.version()
        self._journal.commit(
            self._compacted(self._journal.read(version), 0), after=version
        )
        return self

    def _commit(
        self, rows: DataFrame, notes: dict, keep: bool, newest: list | None = None
    ) -> Table:
        version = self.version()
        existing_folders = (
            self._journal.read(version).get("folders", []) if keep else []
        )
        commit = {
            "schema": rows.schema.toNullable().jsonValue(),
            "partition_by": self.partition_by,
            "newest": newest,
            "folders": [*existing_folders, self._write(rows, self.partition_by)],
            "notes": notes,
        }
        if len(existing_folders) >= MAX_FOLDERS:
            # Compact a directory only once newer data matches its size, so a row is rewritten at most log n times.
            sizes = [
                Folder(self.spark, f"{self.path}/{folder}").size()
                for folder in commit["folders"]
            ]
            candidate_indices = (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            )
            commit = self._compacted(commit, next(candidate_indices, len(sizes) - 2))
        self._journal.commit(commit, after=version)
        return self

    def _compacted(self, commit: dict, start_index: int) -> dict:
        folders = commit["folders"]
        compacted_folder = self._write(
            self._scan(commit, folders[start_index:]), commit["partition_by"]
        )
        return commit | {"folders": [*folders[:start_index], compacted_folder]}

    def _scan(self, commit: dict, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        reader = self.spark.read.schema(schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        if commit["partition_by"]:
            rows = reduce(DataFrame.union, map(reader.parquet, paths)).select(
                *schema.names
            )
        else:
            rows = reader.parquet(*paths)
        return (
            get_latest_records(rows, *commit["newest"])
            if commit["newest"] and len(folders) > 1
            else rows
        )

    def _write(self, rows: DataFrame, partition_by: str | None) -> str:
        folder = unique_name("rows")
        writer = (
            rebalance_for_write(rows, partition_by).write.partitionBy(partition_by)
            if partition_by
            else rows.write
        )
        writer.parquet(f"{self.path}/{folder}")
        return folder
