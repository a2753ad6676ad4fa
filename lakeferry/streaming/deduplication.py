"""Deduplicate messages in a stream that delivers each partition in offset order.

Spark's `dropDuplicatesWithinWatermark` evicts state by watermark, so its result depends on batch
boundaries and it drops messages from producers with lagging clocks. This module instead compares
each message with its previous occurrence, whose timestamp is stored in a state table.

State rows are tagged with `stream_day`, the latest date seen in the stream so far, which is never
earlier than the row's own date. A batch therefore only reads state starting 14 days before its
oldest message: normally two weeks of data, and more only if the batch has older timestamps.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from lakeferry.operators.reuse import materialize
from lakeferry.operators.running import with_preceding_max, offset_block
from lakeferry.sources.tables import stream_table
from lakeferry.sources.topics import TOPIC_PARTITION_COLUMNS
from lakeferry.storage.lake import Lake
from lakeferry.streaming.replay import advance_offsets, replay
from lakeferry.streaming.runner import Writers, is_new_batch

CLEAN_MESSAGES = "silver/clean_messages"
SEEN_MESSAGES = "audit/seen_messages"

DEDUP_WINDOW_DAYS = 14

_DEDUP_KEYS = [*TOPIC_PARTITION_COLUMNS, "fingerprint"]


def fingerprint() -> Column:
    """Return the SHA-256 hash of the message key and value.

    The length prefix distinguishes null from empty and makes the key/value boundary unambiguous.
    """
    length_prefix = "binary(concat(coalesce(length(msg_key), -1), ',', coalesce(length(msg_value), -1), ','))"
    return expr(
        f"unhex(sha2(concat({length_prefix}, coalesce(msg_key, X''), coalesce(msg_value, X'')), 256))"
    )


def find_duplicates(fingerprints_df: DataFrame) -> DataFrame:
    """Return the topic partition and offset of messages at most `DEDUP_WINDOW_DAYS` after their previous occurrence."""
    # Most messages are unique, so only sort those with repeated fingerprints.
    repeated_keys_df = materialize(
        fingerprints_df.groupBy(*_DEDUP_KEYS).count().filter("count > 1")
    )
    occurrence_exprs = {"twin": struct("msg_offset", "broker_ts")}
    candidates_df = fingerprints_df.join(repeated_keys_df, _DEDUP_KEYS, "left_semi")
    with_previous_df = with_preceding_max(
        candidates_df,
        occurrence_exprs,
        _DEDUP_KEYS,
        offset_block("msg_offset"),
        ["msg_offset"],
    )
    return with_previous_df.filter(
        f"broker_ts <= twin.broker_ts + INTERVAL {DEDUP_WINDOW_DAYS} DAYS"
    ).select(*TOPIC_PARTITION_COLUMNS, "msg_offset")


def deduplicate_messages(messages_df: DataFrame, lake: Lake) -> Writers:
    """Return writers that append each non-duplicate message to the clean table, unchanged and exactly once."""
    clean_table = lake.table(CLEAN_MESSAGES)
    state_table = lake.table(SEEN_MESSAGES)

    def deduplicate_batch(batch_df: DataFrame, batch_no: int) -> None:
        if not is_new_batch(state_table, batch_no):
            return
        fingerprints_df = materialize(
            batch_df.select(
                *TOPIC_PARTITION_COLUMNS,
                fingerprint().alias("fingerprint"),
                "msg_offset",
                "broker_ts",
            )
        )
        lookback_start, max_date = fingerprints_df.selectExpr(
            f"date(min(broker_ts)) - {DEDUP_WINDOW_DAYS}", "date(max(broker_ts))"
        ).first()
        notes = state_table.notes()
        offsets = advance_offsets(notes.get("positions", []), fingerprints_df)
        if is_new_batch(clean_table, batch_no):
            seen_df = fingerprints_df
            if state_table.exists():
                seen_df = seen_df.union(
                    state_table.read()
                    .filter(col("stream_day") >= lit(lookback_start))
                    .drop("stream_day")
                )
            duplicates_df = materialize(find_duplicates(seen_df))
            clean_table.append(
                batch_df.join(
                    duplicates_df, [*TOPIC_PARTITION_COLUMNS, "msg_offset"], "left_anti"
                ),
                batch_no=batch_no,
            )
        # Commit the state last so that a retried batch isn't deduplicated against itself.
        stream_day = max(str(max_date or date.min), notes.get("stream_day", ""))
        new_state_df = fingerprints_df.withColumn(
            "stream_day", lit(stream_day).cast("date")
        )
        state_table.append(
            new_state_df, batch_no=batch_no, stream_day=stream_day, positions=offsets
        )

    return [
        messages_df.writeStream.option(
            "checkpointLocation", lake.checkpoint(CLEAN_MESSAGES)
        ).foreachBatch(deduplicate_batch)
    ]


def stream_drop_replays(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the topics into a deduplicated table and return each row's topic partition, offset and timestamp."""
    lake = Lake(spark, lake_dir)
    replay(
        deduplicate_messages(
            stream_table(spark, data_dir, "topic_messages", batch_bytes=None), lake
        )
    )
    return lake.read(CLEAN_MESSAGES).select(
        *TOPIC_PARTITION_COLUMNS, "msg_offset", "broker_ts"
    )
