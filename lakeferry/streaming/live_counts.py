"""Streaming aggregates maintained incrementally in stored tables.

Late rows must never be dropped, so these set no watermark. Their state has one row per window
and group, so it grows over time but not with input volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    window,
)

from lakeferry.functions.json_values import is_json_object, with_json_fields
from lakeferry.functions.text import try_decode_utf8
from lakeferry.shop import SALES, money_sum, get_priced_lines
from lakeferry.sources.tables import stream_table
from lakeferry.storage.lake import Lake
from lakeferry.streaming.replay import replay
from lakeferry.streaming.runner import Writers

HOURLY_SALES = "gold/hourly_sales"
MESSAGE_QUALITY = "audit/message_quality"

ALERT_PERCENT = 1


def upsert_aggregate(
    aggregate: DataFrame, lake: Lake, table_name: str, keys: Sequence[str]
) -> Writers:
    """Return writers that upsert only the changed rows of a streaming aggregate into a table.

    Each row is a running total rather than an increment, so replaying a batch is idempotent.
    """
    table = lake.table(table_name)

    def upsert_batch(updates: DataFrame, batch_no: int) -> None:
        table.merge(
            updates.withColumn("batch_no", lit(batch_no).cast("bigint")),
            keys,
            ["batch_no"],
        )

    writer = aggregate.writeStream.outputMode("update").option(
        "checkpointLocation", lake.checkpoint(table_name)
    )
    return [writer.foreachBatch(upsert_batch)]


def aggregate_hourly_sales(sales: DataFrame) -> DataFrame:
    """Aggregate lines and revenue per hour and country, reporting rows loaded over a day after the sale separately."""
    lines = get_priced_lines(sales).withColumn(
        "late", expr("loaded_at > invoicedate + INTERVAL 24 HOURS")
    )
    return lines.groupBy(
        expr("CAST(date_trunc('hour', invoicedate) AS timestamp_ntz) AS hour_start"),
        "country",
    ).agg(
        expr("count_if(NOT late) AS line_count"),
        money_sum(expr("if(late, NULL, amount)")).alias("revenue"),
        expr("count_if(late) AS late_lines"),
        money_sum(expr("if(late, amount, NULL)")).alias("late_revenue"),
    )


def stream_hourly_sales(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the loaded sales into hourly totals per country, reporting late rows separately."""
    lake = Lake(spark, lake_dir)
    sales = stream_table(spark, data_dir, SALES.entity)
    replay(
        upsert_aggregate(
            aggregate_hourly_sales(sales), lake, HOURLY_SALES, ["hour_start", "country"]
        )
    )
    return lake.read(HOURLY_SALES).drop("batch_no")


def compute_message_quality(messages: DataFrame) -> DataFrame:
    """Count tombstone, unreadable and keyless messages per topic and sliding hour; alert above 1% unreadable."""
    flags = with_json_fields(
        messages, try_decode_utf8(col("msg_value")), names=[]
    ).select(
        "topic",
        "broker_ts",
        isnull("msg_value").alias("deletions"),
        (isnotnull("msg_value") & ~is_json_object()).alias("unreadable"),
        expr("coalesce(length(msg_key), 0) = 0 AS keyless"),
    )
    flag_columns = ["deletions", "unreadable", "keyless"]
    counts = flags.groupBy("topic", window("broker_ts", "1 hour", "15 minutes")).agg(
        count("*").alias("messages"),
        *(count_if(column).alias(column) for column in flag_columns),
    )
    alert = f"unreadable * 100 > messages * {ALERT_PERCENT} AS alert"
    return counts.selectExpr(
        "topic", "window.start AS window_start", "messages", *flag_columns, alert
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Monitor topics for unreadable or keyless messages in one-hour sliding windows; alert above 1% unreadable."""
    lake = Lake(spark, lake_dir)
    messages = stream_table(spark, data_dir, "topic_messages")
    replay(
        upsert_aggregate(
            compute_message_quality(messages),
            lake,
            MESSAGE_QUALITY,
            ["topic", "window_start"],
        )
    )
    return lake.read(MESSAGE_QUALITY).drop("batch_no")
