"""Split each topic partition's stream into batches by message count or by time, whichever comes first.

Each deadline depends on the previous flush, so messages must be processed sequentially. However, a message
that arrives at least two intervals after all earlier ones is always flushed alone, regardless of buffer state.
Each partition is split after these messages, and the segments are processed in parallel. A task reads only
offsets and timestamps, sorted by Spark and delivered a few thousand at a time, so its memory is bounded.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from lakeferry.functions.text import to_epoch_micros
from lakeferry.operators.latest import get_latest_records
from lakeferry.operators.reuse import materialize
from lakeferry.operators.running import with_preceding_max, offset_block
from lakeferry.session import register_module_by_value
from lakeferry.shop import topic_setting
from lakeferry.sources.literals import create_local_dataframe
from lakeferry.sources.tables import stream_table
from lakeferry.sources.topics import TOPIC_PARTITION_COLUMNS
from lakeferry.storage.lake import Lake
from lakeferry.streaming.replay import advance_offsets, replay
from lakeferry.streaming.runner import Writers, is_new_batch

register_module_by_value(__name__)

FLUSHED_BATCHES = "audit/flushed_batches"
OPEN_BUFFERS = "audit/open_buffers"
FINAL_BATCHES = "audit/final_batches"

_BATCH_COLUMNS = [*TOPIC_PARTITION_COLUMNS, "min_offset", "max_offset", "messages"]

# A flushed batch with its flush `time` or, if `closed_by` is null, an open buffer with its deadline and last arrival.
_BUFFER_OUTPUT_SCHEMA = (
    "topic string, partition_id bigint, min_offset bigint, max_offset bigint, messages bigint, time bigint,"
    " closed_by string, arrival bigint"
)


@dataclass
class Buffer:
    """A partition's unflushed batch. Times are in microseconds; `arrival` is the latest arrival time seen."""

    min_offset: int
    max_offset: int
    messages: int
    arrival: int
    deadline: int

    def feed(
        self,
        offsets: np.ndarray,
        timestamps: np.ndarray,
        flush_count: int,
        interval: int,
    ) -> Iterator[tuple]:
        """Consume messages in offset order and yield each batch that is flushed."""
        arrivals = np.maximum.accumulate(np.maximum(timestamps, self.arrival)).tolist()
        start = 0
        while start < len(arrivals):
            if self.messages and arrivals[start] >= self.deadline:
                yield self._flush(self.deadline, "time", interval)
            num_before_deadline = bisect_left(arrivals, self.deadline, start) - start
            num_consumed = min(max(num_before_deadline, 1), flush_count - self.messages)
            if not self.messages:
                self.min_offset = int(offsets[start])
            start += num_consumed
            self.messages += num_consumed
            self.max_offset, self.arrival = int(offsets[start - 1]), arrivals[start - 1]
            if self.messages == flush_count or self.arrival >= self.deadline:
                yield self._flush(
                    self.arrival,
                    "count" if self.messages == flush_count else "time",
                    interval,
                )

    def _flush(self, flush_time: int, reason: str, interval: int) -> tuple:
        batch = (self.min_offset, self.max_offset, self.messages, flush_time, reason)
        self.messages, self.deadline = 0, flush_time + interval
        return batch


def advance_buffers(messages: DataFrame, buffers: DataFrame) -> DataFrame:
    """Feed messages to their partitions' `buffers`, applying each topic's flush limits.

    Returns the flushed batches and the buffer states. Per partition, the state with the highest offset is current.
    """
    message_times = messages.select(
        *TOPIC_PARTITION_COLUMNS,
        "msg_offset",
        to_epoch_micros("broker_ts").alias("time"),
    )
    restored_states = buffers.selectExpr(
        *TOPIC_PARTITION_COLUMNS,
        "max_offset AS msg_offset",
        "struct(max_offset, min_offset, messages, arrival, time AS deadline) AS resumed",
        "arrival AS time",
    )
    window_args = dict(
        keys=TOPIC_PARTITION_COLUMNS,
        block=offset_block("msg_offset"),
        order=["msg_offset"],
    )
    rows = with_preceding_max(
        message_times.unionByName(restored_states, allowMissingColumns=True),
        {"before": col("time")},
        **window_args,
    )
    flush_limits = {
        "size": topic_setting("flush_count"),
        "span": topic_setting("flush_seconds").cast("bigint") * 1_000_000,
    }
    empty_state_sql = (
        "struct(msg_offset AS max_offset, msg_offset AS min_offset, 0L AS messages, time AS arrival,"
        " time + span AS deadline)"
    )
    known_state = expr(
        f"coalesce(resumed, if(time >= before + 2 * span, {empty_state_sql}, NULL))"
    )
    with_initial_state = with_preceding_max(
        materialize(rows).withColumns(flush_limits),
        {"buffer": known_state},
        **window_args,
    ).filter("resumed IS NULL")
    segments = with_initial_state.withColumn(
        "stretch", xxhash64(*TOPIC_PARTITION_COLUMNS, "buffer.max_offset")
    ).drop("resumed", "before")
    sorted_segments = segments.repartition("stretch").sortWithinPartitions(
        *TOPIC_PARTITION_COLUMNS, "msg_offset"
    )
    return sorted_segments.mapInArrow(_advance_buffers_arrow, _BUFFER_OUTPUT_SCHEMA)


def _advance_buffers_arrow(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    segment_id = buffer = None
    for chunk in chunks:
        offsets, timestamps, segment_ids = (
            chunk[name].to_numpy() for name in ("msg_offset", "time", "stretch")
        )
        starts = [0, *np.flatnonzero(segment_ids[1:] != segment_ids[:-1]) + 1]
        flushed_rows, states = [], {}
        for first_row, start, end in zip(
            chunk.take(starts).to_pylist(), starts, [*starts[1:], len(chunk)]
        ):
            partition = first_row["topic"], first_row["partition_id"]
            if first_row["stretch"] != segment_id:
                empty_buffer = Buffer(
                    0, 0, 0, first_row["time"], first_row["time"] + first_row["span"]
                )
                segment_id = first_row["stretch"]
                buffer = (
                    Buffer(**first_row["buffer"])
                    if first_row["buffer"]
                    else empty_buffer
                )
            batches = buffer.feed(
                offsets[start:end],
                timestamps[start:end],
                first_row["size"],
                first_row["span"],
            )
            flushed_rows += [(*partition, *batch, 0) for batch in batches]
            open_batch = buffer.min_offset, buffer.max_offset, buffer.messages
            states[partition] = (
                *partition,
                *open_batch,
                buffer.deadline,
                None,
                buffer.arrival,
            )
        topics, *numeric_columns, reasons, arrivals = zip(
            *flushed_rows, *states.values()
        )
        columns = [topics, *numeric_columns, pa.array(reasons, pa.string()), arrivals]
        yield pa.record_batch(
            columns, names=[*_BATCH_COLUMNS, "time", "closed_by", "arrival"]
        )


def record_flushes(messages: DataFrame, lake: Lake) -> Writers:
    """Return writers that log each flush exactly once and persist the open buffers in a table across restarts."""
    flush_table = lake.table(FLUSHED_BATCHES)
    buffer_table = lake.table(OPEN_BUFFERS)

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        if not is_new_batch(buffer_table, batch_no):
            return
        positions = advance_offsets(buffer_table.notes().get("positions", []), batch)
        previous_states = (
            buffer_table.read()
            if buffer_table.exists()
            else create_local_dataframe(lake.spark, [], _BUFFER_OUTPUT_SCHEMA)
        )
        buffer_output = materialize(advance_buffers(batch, previous_states))
        if is_new_batch(flush_table, batch_no):
            flushed_at = "CAST(timestamp_micros(time) AS timestamp_ntz) AS flushed_at"
            flush_table.append(
                buffer_output.dropna().selectExpr(
                    *_BATCH_COLUMNS, flushed_at, "closed_by"
                ),
                batch_no=batch_no,
            )
        latest_states = get_latest_records(
            buffer_output.filter("closed_by IS NULL").union(previous_states),
            TOPIC_PARTITION_COLUMNS,
            ["max_offset"],
        )
        buffer_table.replace(latest_states, batch_no=batch_no, positions=positions)

    message_times = messages.select(*TOPIC_PARTITION_COLUMNS, "msg_offset", "broker_ts")
    return [
        message_times.writeStream.option(
            "checkpointLocation", lake.checkpoint(FLUSHED_BATCHES)
        ).foreachBatch(process_batch)
    ]


def flush_remaining(lake: Lake) -> DataFrame:
    """Store the non-empty buffers as final batches once the stream has ended, and return all batches."""
    open_buffers = lake.read(OPEN_BUFFERS).filter("messages > 0")
    final_batches = open_buffers.selectExpr(
        *_BATCH_COLUMNS,
        "CAST(NULL AS timestamp_ntz) AS flushed_at",
        "'end' AS closed_by",
    )
    return lake.read(FLUSHED_BATCHES).unionByName(
        lake.store(FINAL_BATCHES, final_batches)
    )


def stream_flush_by_count_or_time(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the topics through their flush buffers and return every batch with its flush reason."""
    lake = Lake(spark, lake_dir)
    replay(
        record_flushes(
            stream_table(spark, data_dir, "topic_messages", batch_bytes=None), lake
        )
    )
    return flush_remaining(lake)
