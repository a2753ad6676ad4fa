"""Sessionize message activity for each topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, to_date, window

from lakeferry.operators.reuse import materialize
from lakeferry.operators.running import with_preceding_max, running_sum
from lakeferry.shop import SALES
from lakeferry.sources.tables import stream_table
from lakeferry.sources.topics import TOPIC_PARTITION_COLUMNS
from lakeferry.storage.lake import Lake
from lakeferry.streaming.replay import replay
from lakeferry.streaming.runner import Writers, is_new_batch

ACTIVITY_SLOTS = "audit/activity_slots"


def aggregate_activity_slots(messages_df: DataFrame, idle_seconds: int) -> DataFrame:
    """Aggregate messages into tumbling windows (slots) of `idle_seconds`.

    Messages in one slot are less than the idle timeout apart, so they always belong to the same session.
    """
    grouped = messages_df.groupBy(
        *TOPIC_PARTITION_COLUMNS,
        window("broker_ts", f"{idle_seconds} seconds")["start"].alias("slot"),
    )
    return grouped.agg(
        expr("min(broker_ts) AS started_at"),
        expr("max(broker_ts) AS ended_at"),
        expr("count(*) AS messages"),
        expr("coalesce(sum(length(msg_value)), 0) AS value_bytes"),
    )


def sessionize_slots(slots_df: DataFrame, idle_seconds: int) -> DataFrame:
    """Merge slots less than `idle_seconds` apart into sessions, scanning each topic partition in parallel by day."""
    window_args = dict(
        keys=TOPIC_PARTITION_COLUMNS, block=to_date("slot"), order=["slot"]
    )
    with_prev_end_df = materialize(
        with_preceding_max(
            _aggregate_activity(slots_df, "slot"),
            {"reach": col("ended_at")},
            **window_args,
        )
    )
    new_session_flag = expr(
        f"if(started_at < reach + INTERVAL {idle_seconds} SECONDS, 0, 1)"
    )
    return _aggregate_activity(
        running_sum(with_prev_end_df, {"period": new_session_flag}, **window_args),
        "period",
    ).drop("period")


def track_activity(messages_df: DataFrame, lake: Lake, idle_seconds: int) -> Writers:
    """Return writers that append each micro-batch's slot aggregates to a table without reading its data.

    Applying `sessionize_slots` to that table gives up-to-date sessions, even when a late message
    extends a session or merges two.
    """
    table = lake.table(ACTIVITY_SLOTS)

    def append_batch(batch_df: DataFrame, batch_no: int) -> None:
        if is_new_batch(table, batch_no):
            table.append(
                aggregate_activity_slots(batch_df, idle_seconds), batch_no=batch_no
            )

    activity_df = messages_df.select(*TOPIC_PARTITION_COLUMNS, "broker_ts", "msg_value")
    return [
        activity_df.writeStream.option(
            "checkpointLocation", lake.checkpoint(ACTIVITY_SLOTS)
        ).foreachBatch(append_batch)
    ]


def stream_activity_periods(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the topics and return each partition's sessions, using the ingestion idle timeout as the session gap."""
    lake = Lake(spark, lake_dir)
    replay(
        track_activity(
            stream_table(spark, data_dir, "topic_messages"), lake, SALES.idle_seconds
        )
    )
    return sessionize_slots(lake.read(ACTIVITY_SLOTS), SALES.idle_seconds)


def _aggregate_activity(df: DataFrame, group_col: str) -> DataFrame:
    return df.groupBy(*TOPIC_PARTITION_COLUMNS, group_col).agg(
        expr("min(started_at) AS started_at"),
        expr("max(ended_at) AS ended_at"),
        expr("sum(messages) AS messages"),
        expr("sum(value_bytes) AS value_bytes"),
    )
