"""Land topics in the bronze layer as JSON Lines objects named by partition and offset range."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    is_valid_utf8,
    lit,
    localtimestamp,
    md5,
    regexp_replace,
    row_number,
    rtrim,
    struct,
    to_date,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from lakeferry.contracts import Contract
from lakeferry.functions.encoding import EVENT_DATE_HEADER
from lakeferry.functions.paths import relative_folder, object_name
from lakeferry.operators.conform import with_event_time
from lakeferry.operators.latest import get_latest_records
from lakeferry.operators.reuse import materialize
from lakeferry.shop import SALES, filter_by_topic, get_topic_contract
from lakeferry.sources.literals import create_local_dataframe
from lakeferry.sources.tables import (
    BATCH_BYTES,
    MESSAGE_SCHEMA,
    SCHEMAS,
    read_table,
    stream_table,
)
from lakeferry.sources.topics import TOPIC_PARTITION_COLUMNS, TopicStats, Topic
from lakeferry.storage.files import ensure_min_partitions
from lakeferry.storage.lake import Lake
from lakeferry.storage.table import Table
from lakeferry.streaming.replay import NO_SPLIT, Parts
from lakeferry.streaming.runner import drain, is_new_batch

# The consumer group used for landing.
LANDING_GROUP = "s3_ingestion_group"

_OBJECT_SCHEMA = (
    "topic string, partition_id bigint, min_offset bigint, max_offset bigint, line_count bigint,"
    " offsets array<bigint>, object_path string, object_bytes bigint"
)
_BATCH_COLUMNS = "first_offset bigint, last_offset bigint, consumed bigint, landed bigint, batch_no bigint"

# Offsets are bucketed into segments of about this many objects, so a high-volume day doesn't cause skew.
_OBJECTS_PER_SEGMENT = 64

# Approximate bytes of lines per task when landing a large batch.
TASK_BYTES = 64 * 1024**2


def line_rejection_reason() -> Column:
    """Return the reason `msg_value` is not a valid single line of text, or null if it is valid."""
    text = col("msg_value").cast("string")
    return (
        when(text.isNull() | (text == ""), "no_value")
        .when(~is_valid_utf8(text), "not_utf8")
        .when(text.contains("\n") | text.contains("\r"), "line_break")
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that can't be landed, with their original bytes and a `reason`."""
    return messages.withColumn("reason", line_rejection_reason()).filter(
        "reason IS NOT NULL"
    )


def batch_into_objects(
    messages: DataFrame,
    contract: Contract,
    event_time_field: str | None,
    apart: Sequence[str] = ("filed_on",),
    num_tasks: float = 1,
) -> DataFrame:
    """Group each topic partition's valid lines, in offset order, into objects of at most `flush_count` lines.

    A line's timestamp is its `event_time_field`, falling back to the broker timestamp if missing or invalid.
    An object's path uses the timestamp of its last line. Lines that differ in an `apart` column never share
    an object, so by default each is stored under its own date. Names are deterministic regardless of `num_tasks`.
    """
    max_lines = max(contract.flush_count, 1)
    lines = messages.filter(line_rejection_reason().isNull()).withColumn(
        "line", col("msg_value").cast("string")
    )
    timestamped_lines = _with_partition_time(lines, event_time_field).withColumns(
        {
            "filed_on": to_date("filed_at"),
            "stretch": expr(f"msg_offset div {max_lines * _OBJECTS_PER_SEGMENT}"),
        }
    )
    group_keys = [*TOPIC_PARTITION_COLUMNS, *apart, "stretch"]
    objects = (
        ensure_min_partitions(timestamped_lines, num_tasks, *group_keys)
        .withColumn(
            "position",
            row_number().over(Window.partitionBy(*group_keys).orderBy("msg_offset")),
        )
        .groupBy(*group_keys, expr(f"(position - 1) div {max_lines}"))
        .agg(
            expr("min(msg_offset) AS min_offset"),
            expr("max(msg_offset) AS max_offset"),
            expr("count(*) AS line_count"),
            expr("max_by(filed_at, msg_offset) AS filed_at"),
            expr("sort_array(collect_list(struct(msg_offset, line))) AS rows"),
        )
    )
    content_id = regexp_replace(
        md5(F.hex(xxhash64("rows"))), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
    name = object_name(
        "filed_at", "partition_id", "min_offset", "max_offset", content_id
    )
    return objects.withColumn(
        "object_path", concat(lit(contract.prefix), name)
    ).selectExpr(
        *TOPIC_PARTITION_COLUMNS,
        *(column for column in apart if column != "filed_on"),
        *(
            "min_offset",
            "max_offset",
            "line_count",
            "rows.msg_offset AS offsets",
            "object_path",
            "rows.line AS lines",
        ),
    )


class _PartitionStats(NamedTuple):
    """The offset range, message counts and size of one topic partition within a batch."""

    topic: str
    partition_id: int
    first_offset: int
    last_offset: int
    consumed: int
    landed: int
    value_bytes: int


class LandingSink:
    """Lands one dataset's messages exactly once and records its writes in audit tables.

    Each batch writes its objects, logs them, quarantines rejected messages, and finally commits the
    consumer group's offsets. A failed batch commits nothing, and a retry writes the same objects under
    the same names. With `consecutive`, an object holds consecutive lines rather than those of one day.

    If the topic reports its backlog, a batch is read once and counted as it is written. Otherwise, or if a
    message is rejected, it is read again: caching it would take many times the size of its compressed files.
    """

    def __init__(
        self,
        lake: Lake,
        contract: Contract,
        event_time_field: str | None,
        group_id: str = LANDING_GROUP,
        consecutive: bool = False,
    ):
        self.lake = lake
        self.contract = contract
        self.group = group_id
        self.consecutive = consecutive
        self._event_time = event_time_field
        base_dir = lake.bronze.home(contract.prefix)
        dataset_name = contract.prefix.strip("/").replace("/", "_")
        self._checkpoints = f"{base_dir}/_checkpoints/{dataset_name}"
        self._objects = Table(lake.spark, f"{base_dir}/audit/{dataset_name}_objects")
        self._commits = Table(lake.spark, f"{base_dir}/audit/{dataset_name}_commits")
        self._set_aside = Table(
            lake.spark, f"{base_dir}/quarantine/{dataset_name}_unlanded"
        )

    def writer(
        self,
        messages: DataFrame,
        splitter: Parts = NO_SPLIT,
        topic: Topic | None = None,
    ) -> DataStreamWriter:
        """Return a writer that lands every message, regardless of arrival order, and resumes from its checkpoint.

        `topic` is the optional source topic, used to estimate the backlog size.
        """

        def land_batch(batch: DataFrame, batch_no: int) -> None:
            self.land(batch, batch_no, topic.published() if topic else None)

        return splitter.writer(
            messages, f"{self._checkpoints}/landing", land_batch, cache=False
        )

    def consumer(
        self, messages: DataFrame, splitter: Parts = NO_SPLIT
    ) -> DataStreamWriter:
        """Return a writer that lands an offset-ordered stream from the committed offsets, even without a checkpoint."""

        def land_unconsumed(batch: DataFrame, _batch_no: int) -> None:
            pending = filter_unconsumed(batch, self.positions())
            if not pending.isEmpty():
                self.land(pending, self.last_batch() + 1)

        return splitter.writer(
            messages, f"{self._checkpoints}/consumer", land_unconsumed, cache=False
        )

    def land(
        self, batch: DataFrame, batch_no: int, topic_stats: TopicStats | None = None
    ) -> None:
        if not is_new_batch(self._commits, batch_no):
            return
        # The backlog is an upper bound on the batch size, but one spanning many batches would give each too many tasks.
        backlog_bytes = (
            topic_stats.value_bytes - self._commits.notes().get("value_bytes", 0)
            if topic_stats
            else 0
        )
        if not is_new_batch(self._objects, batch_no):
            partition_stats = _collect_partition_stats(batch)
        elif 0 < backlog_bytes <= BATCH_BYTES:
            partition_stats = self._write_and_tally(
                batch, batch_no, backlog_bytes, topic_stats.partitions
            )
        else:
            partition_stats = _collect_partition_stats(batch)
            self._objects.append(
                self._put(batch, sum(stats.value_bytes for stats in partition_stats)),
                batch_no=batch_no,
            )

        if any(
            stats.landed < stats.consumed for stats in partition_stats
        ) and is_new_batch(self._set_aside, batch_no):
            self._set_aside.append(
                get_rejected_messages(batch.drop("headers")), batch_no=batch_no
            )
        self._commit(partition_stats, batch_no)

    def last_batch(self) -> int:
        return self._commits.notes().get("batch_no", -1)

    def lines_landed(self) -> int:
        """Return the total number of lines written by committed batches."""
        return self._commits.notes().get("lines", 0)

    def positions(self) -> DataFrame:
        """Return the consumer group's `next_offset` for each partition it has read."""
        committed_offsets = self._commits.notes().get("positions", [])
        return create_local_dataframe(
            self.lake.spark,
            committed_offsets,
            "topic string, partition_id bigint, next_offset bigint",
        )

    def objects(self) -> DataFrame:
        """Return each written object with its topic, partition, offsets, line count and size."""
        return self._read(self._objects, _OBJECT_SCHEMA)

    def commits(self) -> DataFrame:
        """Return the group's commits in the broker's log format, each with its batch's offset range and counts."""
        return self._read(
            self._commits, f"{SCHEMAS['consumer_commits']}, {_BATCH_COLUMNS}"
        )

    def set_aside(self) -> DataFrame:
        return self._read(self._set_aside, f"{MESSAGE_SCHEMA}, reason string")

    def _put(self, batch: DataFrame, size_bytes: int) -> DataFrame:
        split_columns = () if self.consecutive else ("filed_on",)
        objects = batch_into_objects(
            batch,
            self.contract,
            self._event_time,
            split_columns,
            size_bytes / TASK_BYTES,
        )
        return self.lake.bronze.put(self.contract.prefix, objects)

    def _write_and_tally(
        self, batch: DataFrame, batch_no: int, size_bytes: int, partitions: list[tuple]
    ) -> list[_PartitionStats]:
        """Write and log a batch's objects. Return partition stats, taken from the write if every message landed."""
        input_metrics = Observation()
        output_metrics = Observation()
        objects = self._put(
            batch.observe(input_metrics, count("*").alias("messages")), size_bytes
        )
        stats_expr = array(
            *(_partition_stats_from_objects(*partition) for partition in partitions)
        ).alias("partitions")
        self._objects.append(
            objects.observe(output_metrics, stats_expr), batch_no=batch_no
        )
        partition_stats = [
            stats
            for stats in map(_PartitionStats._make, output_metrics.get["partitions"])
            if stats.landed
        ]
        # A retried read task is counted twice, which only costs a second pass.
        all_landed = (
            partition_stats
            and sum(stats.landed for stats in partition_stats)
            == input_metrics.get["messages"]
        )
        return partition_stats if all_landed else _collect_partition_stats(batch)

    def _commit(self, partition_stats: list[_PartitionStats], batch_no: int) -> None:
        metadata = self._commits.notes()
        positions = {
            (topic, partition): offset
            for topic, partition, offset in metadata.get("positions", [])
        }
        rows = []
        for (
            topic,
            partition,
            first_offset,
            last_offset,
            consumed,
            landed,
            _,
        ) in partition_stats:
            next_offset = positions[topic, partition] = max(
                last_offset + 1, positions.get((topic, partition), last_offset)
            )
            rows.append(
                (
                    self.group,
                    topic,
                    partition,
                    next_offset,
                    None,
                    first_offset,
                    last_offset,
                    consumed,
                    landed,
                    batch_no,
                )
            )
        commits = create_local_dataframe(
            self.lake.spark, rows, f"{SCHEMAS['consumer_commits']}, {_BATCH_COLUMNS}"
        )
        self._commits.append(
            commits.withColumn("committed_at", localtimestamp()).coalesce(1),
            batch_no=batch_no,
            lines=metadata.get("lines", 0)
            + sum(stats.landed for stats in partition_stats),
            value_bytes=metadata.get("value_bytes", 0)
            + sum(stats.value_bytes for stats in partition_stats),
            positions=[[*key, offset] for key, offset in positions.items()],
        )

    def _read(self, table: Table, schema: str) -> DataFrame:
        return (
            table.read()
            if table.exists()
            else create_local_dataframe(self.lake.spark, [], schema)
        )


def filter_unconsumed(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return messages at or above their partition's `next_offset`, and all messages of partitions without one."""
    joined = messages.join(positions, TOPIC_PARTITION_COLUMNS, "left")
    return joined.filter("next_offset IS NULL OR msg_offset >= next_offset").select(
        *messages.columns
    )


def get_topic_contracts(df: DataFrame) -> list[Contract]:
    """Return one contract per topic in `df`, including the sales topic even if it has no messages yet."""
    topics = {SALES.topic, *df.agg(collect_set("topic")).first()[0]}
    return [get_topic_contract(topic) for topic in sorted(topics)]


def summarize_landed_folders(
    lake: Lake, contracts: Sequence[Contract], event_time_field: str
) -> DataFrame:
    """Count the lines, bytes and broker-timestamp fallbacks in the landed files, per topic and date folder."""
    datasets = [
        lake.bronze.lines(contract.prefix).select(
            lit(contract.topic).alias("topic"),
            rtrim(relative_folder("object_path", contract.prefix), lit("/")).alias(
                "folder"
            ),
            "line",
        )
        for contract in contracts
    ]
    lines = with_event_time(
        reduce(DataFrame.union, datasets), col("line"), event_time_field
    )
    return lines.groupBy("topic", "folder").agg(
        expr("count(*) AS line_count"),
        expr("sum(octet_length(line) + 1) AS byte_count"),
        expr("count_if(event_time IS NULL) AS fallback_lines"),
    )


def topic_to_bronze_stream(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    flush_count: int | None = None,
) -> DataFrame:
    """Land all new messages in the broker's log, restarting once partway; return `summarize_landed_folders`.

    `flush_count` overrides each contract's limit on lines per file.
    """
    lake, splitter = Lake(spark, lake_dir), Parts(2)
    contracts = get_topic_contracts(read_table(spark, data_dir, "topic_messages"))
    contracts = [
        replace(contract, flush_count=flush_count or contract.flush_count)
        for contract in contracts
    ]
    stream = stream_table(spark, data_dir, "topic_messages")
    splitter.replay(
        [
            LandingSink(lake, c, SALES.event_time).writer(
                filter_by_topic(stream, c), splitter
            )
            for c in contracts
        ]
    )
    return summarize_landed_folders(lake, contracts, SALES.event_time)


def take_over_landing(
    message_log: DataFrame,
    stream: DataFrame,
    commits: DataFrame,
    group_id: str,
    lake: Lake,
) -> DataFrame:
    """Land a stopped consumer group's unconsumed messages and commit its new offsets in the lake.

    `message_log` is a static view of the same topics as `stream`, used only to list the partitions.
    Returns, per partition, the `start_offset`, the number of messages consumed and landed by this run's
    batches, and the `new_offset`.
    """
    partitions = materialize(message_log.select(*TOPIC_PARTITION_COLUMNS).distinct())
    last_commits = get_latest_records(
        commits.filter(col("group_id") == group_id),
        TOPIC_PARTITION_COLUMNS,
        ["committed_at", "next_offset"],
    )
    initial_offsets = materialize(
        last_commits.select(*TOPIC_PARTITION_COLUMNS, "next_offset")
    )
    sinks = [
        LandingSink(lake, contract, SALES.event_time, group_id)
        for contract in get_topic_contracts(partitions)
    ]
    last_batch_nos = [sink.last_batch() for sink in sinks]
    drain(
        [
            sink.writer(
                filter_unconsumed(
                    filter_by_topic(stream, sink.contract), initial_offsets
                )
            )
            for sink in sinks
        ]
    )

    sink_commits = (
        sink.commits().withColumn("is_new", col("batch_no") > last_batch_no)
        for sink, last_batch_no in zip(sinks, last_batch_nos)
    )
    return (
        reduce(DataFrame.union, sink_commits)
        .join(partitions, TOPIC_PARTITION_COLUMNS, "full")
        .join(
            initial_offsets.withColumnRenamed("next_offset", "handed_over"),
            TOPIC_PARTITION_COLUMNS,
            "left",
        )
        .groupBy(*TOPIC_PARTITION_COLUMNS)
        .agg(
            expr(
                "coalesce(max(next_offset) FILTER (WHERE NOT is_new), max(handed_over)) AS start_offset"
            ),
            expr("sum(if(is_new, consumed, 0)) AS consumed"),
            expr("sum(if(is_new, landed, 0)) AS landed"),
            expr("coalesce(max(next_offset), max(handed_over)) AS new_offset"),
        )
    )


def topic_resume_from_commits(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Resume landing from the offsets last committed by the previous loader's consumer group."""
    return take_over_landing(
        read_table(spark, data_dir, "topic_messages"),
        stream_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "consumer_commits"),
        LANDING_GROUP,
        Lake(spark, lake_dir),
    )


def _collect_partition_stats(batch: DataFrame) -> list[_PartitionStats]:
    aggregates = (
        F.min("msg_offset"),
        F.max("msg_offset"),
        count("*"),
        count_if(line_rejection_reason().isNull()),
    )
    value_bytes = expr("coalesce(sum(octet_length(msg_value)), 0)")
    return [
        _PartitionStats(*row)
        for row in batch.groupBy(*TOPIC_PARTITION_COLUMNS)
        .agg(*aggregates, value_bytes)
        .collect()
    ]


def _partition_stats_from_objects(topic: str, partition: int) -> Column:
    """Return a partition's `_PartitionStats` as an aggregate over a batch's objects, assuming all messages landed."""

    def if_in_partition(column: str) -> Column:
        return when(
            (col("topic") == topic) & (col("partition_id") == partition), col(column)
        )

    offset_range = (
        F.min(if_in_partition("min_offset")),
        F.max(if_in_partition("max_offset")),
    )
    line_count = F.sum(if_in_partition("line_count"))
    return struct(
        lit(topic),
        lit(partition),
        *offset_range,
        line_count,
        line_count,
        F.sum(if_in_partition("object_bytes")) - line_count,
    )


def _with_partition_time(lines: DataFrame, event_time_field: str | None) -> DataFrame:
    """Add the partitioning timestamp `filed_at`. Only lines without a valid event date header are parsed."""
    if event_time_field is None:
        return lines.withColumn("filed_at", col("broker_ts"))
    header = (
        col("headers")[EVENT_DATE_HEADER] if "headers" in lines.columns else lit(None)
    )
    header_time = header.try_cast("timestamp_ntz")
    timestamped_lines = with_event_time(
        lines, when(header_time.isNull(), col("line")), event_time_field
    )
    return timestamped_lines.withColumn(
        "filed_at", coalesce(header_time, "event_time", "broker_ts")
    )
