"""Derive batches and compacted logs from the topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from lakeferry.functions.paths import object_name
from lakeferry.functions.text import try_decode_utf8
from lakeferry.operators.conform import with_event_time
from lakeferry.operators.latest import get_latest_records
from lakeferry.operators.reuse import materialize
from lakeferry.operators.running import with_row_number, offset_block
from lakeferry.shop import SALES, topic_setting
from lakeferry.sources.tables import read_table
from lakeferry.sources.topics import TOPIC_PARTITION_COLUMNS
from lakeferry.storage.lake import Lake


def batch_by_count(
    messages: DataFrame, batch_size: Column, event_time_field: str
) -> DataFrame:
    """Split each partition into batches of `batch_size` messages, and generate each batch's object name.

    A batch's event time is that of its last message, falling back to the broker timestamp. Only
    offsets are sorted, and only the last message of each batch is parsed.
    """
    offsets = messages.select(*TOPIC_PARTITION_COLUMNS, "msg_offset")
    batches = materialize(
        with_row_number(
            offsets,
            "position",
            TOPIC_PARTITION_COLUMNS,
            offset_block("msg_offset"),
            ["msg_offset"],
        )
        .withColumn("batch_size", batch_size)
        .groupBy(
            *TOPIC_PARTITION_COLUMNS, expr("(position - 1) div batch_size AS batch_no")
        )
        .agg(
            expr("count(*) AS messages"),
            expr("min(msg_offset) AS min_offset"),
            expr("max(msg_offset) AS max_offset"),
        )
    )
    last_messages = messages.withColumnRenamed("msg_offset", "max_offset").join(
        batches, [*TOPIC_PARTITION_COLUMNS, "max_offset"]
    )
    timestamped = with_event_time(
        last_messages, try_decode_utf8(col("msg_value")), event_time_field
    )
    return timestamped.select(
        *batches.columns, coalesce("event_time", "broker_ts").alias("event_time")
    ).withColumn(
        "object_name",
        object_name("event_time", "partition_id", "min_offset", "max_offset"),
    )


def flush_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the objects a loader would write for the topics when flushing by message count."""
    return batch_by_count(
        read_table(spark, data_dir, "topic_messages"),
        topic_setting("flush_count"),
        SALES.event_time,
    )


def compact_log(messages: DataFrame) -> DataFrame:
    """Return the latest message and `versions` count per partition and key; a tombstone (null value) deletes the key."""
    keyed = messages.filter("msg_key IS NOT NULL")
    return get_latest_records(
        keyed,
        [*TOPIC_PARTITION_COLUMNS, "msg_key"],
        ["msg_offset"],
        count_as="versions",
    ).filter("msg_value IS NOT NULL")


def topic_latest_per_key(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store the compacted log of all topics, and return the position and size of each retained message."""
    compacted = compact_log(read_table(spark, data_dir, "topic_messages"))
    stored = Lake(spark, lake_dir).store("silver/compacted_messages", compacted)
    return stored.selectExpr(
        *TOPIC_PARTITION_COLUMNS,
        "msg_offset",
        "bigint(length(msg_value)) AS value_bytes",
        "versions",
    )
