"""A data lake with raw bronze data, tables and streaming checkpoints under one root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lakeferry.contracts import Contract, resolve_secret
from lakeferry.errors import ContractError
from lakeferry.session import configure
from lakeferry.storage.bronze import Bronze
from lakeferry.storage.files import Folder, new_work_folder
from lakeferry.storage.table import Table

LAYERS = ("source", "bronze", "silver", "gold", "audit", "quarantine")

# Maps a contract's object store settings to Hadoop S3A option names.
S3A_SETTINGS = {
    "endpoint": "endpoint",
    "access_key": "access.key",
    "secret_key": "secret.key",
    "secure": "connection.ssl.enabled",
}


class Lake:
    """A data lake at `root`, which defaults to a new directory under the cluster's shared checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = configure(spark)
        self.root = (root or new_work_folder(spark, "lake")).rstrip("/")
        self.bronze = Bronze(spark, self.root)

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return a handle to the table 'LAYER/NAME', which may not exist yet."""
        return Table(self.spark, f"{self.root}/{name}", partition_by)

    def store(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        return self.table(name, partition_by).replace(df).read()

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def append_stream(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream to the table 'LAYER/NAME' with exactly-once semantics."""
        writer = df.writeStream.format("parquet")
        return writer.options(
            path=f"{self.root}/{name}", checkpointLocation=self.checkpoint(name)
        )

    def read(self, name: str) -> DataFrame:
        """Read a table written by either batch commits or a streaming file sink."""
        table = self.table(name)
        return table.read() if table.exists() else self.spark.read.parquet(table.path)

    def table_names(self) -> list[str]:
        root = Folder(self.spark, self.root)
        names = (
            f"{layer}/{name}" for layer in LAYERS for name in root.names(f"{layer}/*")
        )
        return [
            name for name in names if root.names(f"{name}/{{_commits,_spark_metadata}}")
        ]


def connect_bucket(spark: SparkSession, contract: Contract) -> str:
    """Configure access to the contract's S3-compatible bucket and return its URL for use as a lake root."""
    bucket = contract.store.get("bucket_name")
    if not bucket:
        raise ContractError("bucket_name is missing")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.s3a.bucket.{bucket}.path.style.access", "true")
    for setting, option in S3A_SETTINGS.items():
        if setting in contract.store:
            hadoop_conf.set(
                f"fs.s3a.bucket.{bucket}.{option}",
                resolve_secret(contract.store[setting]),
            )
    return f"s3a://{bucket}"
