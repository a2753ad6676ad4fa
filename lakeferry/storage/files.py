"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
import uuid
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from lakeferry.errors import CommitError, LakeError
from lakeferry.session import is_local_mode, get_shuffle_partitions

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise LakeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeferry-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/lakeferry/{unique_name(prefix)}"


def rebalance_for_write(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Skewed partitions are still split across tasks."""
    # Use enough shuffle partitions that those without skewed keys stay below the split threshold.
    return df.hint(
        "rebalance", max(get_shuffle_partitions(df.sparkSession), 256), *partition_cols
    )


def ensure_min_partitions(
    df: DataFrame, min_partitions: float, *partition_cols: str
) -> DataFrame:
    """Ensure that a subsequent shuffle on `partition_cols` uses at least `min_partitions` partitions.

    Spark can coalesce shuffle partitions but not add more, so their size would otherwise grow with the input.
    """
    return (
        df.repartition(ceil(min_partitions), *partition_cols)
        if min_partitions > get_shuffle_partitions(df.sparkSession)
        else df
    )


class Folder:
    """A directory that may not exist yet. Names passed to its methods are relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _locate(self, name: str):
        return self._hadoop_path(self / name)

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted base names of the paths matching a glob pattern."""
        return sorted(
            status.getPath().getName()
            for status in self._fs.globStatus(self._locate(pattern)) or []
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM."""
        matches = self._fs.globStatus(self._locate(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self) -> int:
        return self._fs.getContentSummary(self._locate("")).getLength()

    def uri(self) -> str:
        """Return the URI prefix of Spark's `_metadata.file_path` for files under this directory."""
        qualified_path = self._fs.makeQualified(self._locate("")).toString()
        return self._hadoop_path(qualified_path).toUri().toString().rstrip("/") + "/"

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._locate(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = unique_name("_draft")
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Raises CommitError if the target exists or the rename fails."""
        if self.exists(new_name) or not self._fs.rename(
            self._locate(name), self._locate(new_name)
        ):
            raise CommitError(
                f"could not create {self / new_name}; is another writer at work?"
            )
