"""Topics: partitioned logs of keyed messages, backed by Kafka or a directory.

Both backends accept DataFrames with msg_key, msg_value and an optional `headers` string map.
Reads also include topic, partition_id, msg_offset and broker_ts.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from datetime import datetime
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr, lit, localtimestamp

from lakeferry.contracts import Contract, resolve_secret
from lakeferry.errors import ContractError
from lakeferry.sources.literals import create_local_dataframe
from lakeferry.sources.tables import BATCH_BYTES, MESSAGE_SCHEMA, NO_AGE_LIMIT
from lakeferry.storage.files import Folder, unique_name
from lakeferry.storage.journal import parse_document

LOG_SCHEMA = f"{MESSAGE_SCHEMA}, headers map<string,string>"
TOPIC_PARTITION_COLUMNS = ["topic", "partition_id"]

# Maximum messages per micro-batch. Limits how much of a broker's backlog is reprocessed after a failure.
BATCH_MESSAGES = 100_000_000

# Each write task buffers one Parquet row group per topic partition.
_ROW_GROUP_BYTES = 16 * 1024**2


class TopicStats(NamedTuple):
    """A topic's (topic, partition_id) pairs and the cumulative size in bytes of all published values."""

    partitions: list[tuple[str, int]]
    value_bytes: int


class Topic(Protocol):
    def publish(
        self, messages: DataFrame, get_metadata: Callable[[], dict] = dict
    ) -> int:
        """Append messages, partitioned by key, and return the message count.

        If the backend can commit metadata atomically with the messages, `get_metadata` is called
        after the write and its result is stored with them.
        """

    def last_memo(self) -> dict:
        """Return the commit metadata of the last published batch, or an empty dict."""

    def published(self) -> TopicStats | None:
        """Return cumulative topic statistics, or None if they would require scanning the messages."""

    def read(self) -> DataFrame:
        """Read all retained messages without advancing any consumer offsets."""

    def stream(self, small_batches: bool = False) -> DataFrame:
        """Stream messages from the earliest offset."""


class FolderTopic:
    """A file-backed topic for deployments without a broker, with one Parquet directory per published batch.

    A single rename commits each batch together with its metadata. This gives exactly-once publishing
    on filesystems with atomic directory renames, such as HDFS.
    """

    _SEGMENTS = "segment-*"
    _RECEIPT = "_receipt.json"

    def __init__(
        self, spark: SparkSession, name: str, path: str, num_partitions: int = 3
    ):
        self.spark = spark
        self.name = name
        self.partitions = num_partitions
        self._folder = Folder(spark, path)

    def publish(
        self, messages: DataFrame, get_metadata: Callable[[], dict] = dict
    ) -> int:
        last_commit = self._last_receipt()
        # Offsets must increase but may have gaps, so each task assigns its own without a shuffle.
        records = _with_headers(messages).select(
            lit(self.name).alias("topic"),
            expr(f"pmod(xxhash64(binary(msg_key)), {self.partitions}) AS partition_id"),
            expr(
                f"{last_commit['end_offset']} + monotonically_increasing_id() AS msg_offset"
            ),
            expr("binary(msg_key) AS msg_key"),
            expr("binary(msg_value) AS msg_value"),
            localtimestamp().alias("broker_ts"),
            "headers",
        )
        metrics = Observation()
        observed_records = records.observe(
            metrics,
            expr("count(*) AS messages"),
            expr("max(msg_offset) + 1 AS end_offset"),
            expr("sum(octet_length(msg_value)) AS value_bytes"),
        )
        staging_dir = unique_name("_staging")
        writer = observed_records.withColumn(
            "partition", col("partition_id")
        ).write.partitionBy("partition")
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            self._folder / staging_dir
        )
        segment = last_commit["segment"] + 1
        commit = {
            "segment": segment,
            "end_offset": metrics.get["end_offset"] or last_commit["end_offset"],
            "memo": get_metadata(),
        }
        if "value_bytes" in last_commit:
            commit["value_bytes"] = last_commit["value_bytes"] + (
                metrics.get["value_bytes"] or 0
            )
        self._folder.write_text(f"{staging_dir}/{self._RECEIPT}", json.dumps(commit))
        self._folder.rename(staging_dir, f"segment-{segment:012d}")
        return metrics.get["messages"]

    def last_memo(self) -> dict:
        return self._last_receipt()["memo"]

    def published(self) -> TopicStats | None:
        """Return cumulative topic statistics, or None if byte counts were not tracked from the first commit."""
        total_bytes = self._last_receipt().get("value_bytes")
        return (
            None
            if total_bytes is None
            else TopicStats(
                [(self.name, partition_id) for partition_id in range(self.partitions)],
                total_bytes,
            )
        )

    def read(self) -> DataFrame:
        if self._folder.last_name(self._SEGMENTS) is None:
            return create_local_dataframe(self.spark, [], LOG_SCHEMA)
        reader = self.spark.read.schema(LOG_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self._folder / self._SEGMENTS)

    def stream(self, small_batches: bool = False) -> DataFrame:
        """Stream messages. `small_batches` limits each micro-batch to half the topic's current file count."""
        reader = self.spark.readStream.schema(LOG_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        if small_batches:
            reader = reader.option(
                "maxFilesPerTrigger", max(1, len(self.read().inputFiles()) // 2)
            )
        else:
            reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
        return reader.option("maxFileAge", NO_AGE_LIMIT).parquet(
            self._folder / self._SEGMENTS
        )

    def _last_receipt(self) -> dict:
        segment = self._folder.last_name(self._SEGMENTS)
        if segment is None:
            return {"segment": 0, "end_offset": 0, "value_bytes": 0, "memo": {}}
        commit_path = f"{segment}/{self._RECEIPT}"
        return parse_document(
            self._folder.read_text(commit_path), self._folder / commit_path
        )


class KafkaTopic:
    """The Kafka topic for a contract. Requires the spark-sql-kafka package.

    Spark's Kafka sink is at-least-once, so retries can produce duplicates. Silver tables deduplicate
    by key, and `stream_drop_replays` deduplicates the topic's messages themselves.

    Spark cannot truncate a Kafka topic, so after a reset `since` makes readers skip older messages.
    `positions` overrides `since` with a consumer group's next offset for every partition (-2 for earliest).
    """

    def __init__(
        self,
        spark: SparkSession,
        contract: Contract,
        since: datetime | None = None,
        positions: Mapping[int, int] | None = None,
    ):
        if not contract.brokers:
            raise ContractError("bootstrap_servers is missing")
        self.spark = spark
        self._contract = contract
        self._since, self._positions = since, positions
        self._connection = {"kafka.bootstrap.servers": resolve_secret(contract.brokers)}

    def publish(
        self, messages: DataFrame, get_metadata: Callable[[], dict] = dict
    ) -> int:
        metrics = Observation()
        records = to_kafka(messages).observe(metrics, count("*").alias("messages"))
        options = self._connection | {
            "topic": self._contract.topic,
            "kafka.acks": "all",
        }
        records.write.format("kafka").options(**options).save()
        return metrics.get["messages"]

    def last_memo(self) -> dict:
        return {}

    def published(self) -> TopicStats | None:
        return None

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self, small_batches: bool = False) -> DataFrame:
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.stream_options(small_batches))
            .load()
        )

    def read_options(self) -> dict[str, str]:
        options = self._connection | {
            "subscribe": self._contract.topic,
            "includeHeaders": "true",
            # Split hot partitions into offset ranges so that multiple tasks can read them in parallel.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if self._positions:
            return options | {
                "startingOffsets": json.dumps(
                    {self._contract.topic: dict(self._positions)}
                )
            }
        if self._since is None:
            return options | {"startingOffsets": "earliest"}
        start_millis = str(int(self._since.timestamp() * 1000))
        return options | {
            "startingTimestamp": start_millis,
            "startingOffsetsByTimestampStrategy": "latest",
        }

    def stream_options(self, small_batches: bool = False) -> dict[str, str]:
        """Return options that trigger a micro-batch when the contract's flush count or flush interval is reached."""
        flush_count = str(self._contract.flush_count)
        trigger_options = {
            "minOffsetsPerTrigger": flush_count,
            "maxTriggerDelay": f"{self._contract.flush_seconds}s",
        }
        return (
            self.read_options()
            | trigger_options
            | {
                "maxOffsetsPerTrigger": (
                    flush_count if small_batches else str(BATCH_MESSAGES)
                )
            }
        )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema of Spark's Kafka sink."""
    return _with_headers(messages).selectExpr(
        "binary(msg_key) AS key",
        "binary(msg_value) AS value",
        "map_entries(CAST(headers AS map<string,binary>)) AS headers",
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema, keeping the last value for duplicate header keys."""
    deduplicated_headers = "filter(headers, (h, i) -> NOT array_contains(slice(headers.key, i + 2, size(headers)), h.key))"
    return records.selectExpr(
        "topic",
        "bigint(partition) AS partition_id",
        "offset AS msg_offset",
        "key AS msg_key",
        "value AS msg_value",
        "CAST(timestamp AS timestamp_ntz) AS broker_ts",
        f"CAST(map_from_entries({deduplicated_headers}) AS map<string,string>) AS headers",
    )


def _with_headers(messages: DataFrame) -> DataFrame:
    if "headers" in messages.columns:
        return messages
    return messages.withColumn("headers", lit(None).cast("map<string,string>"))
