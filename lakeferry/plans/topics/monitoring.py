"""Topic health metrics: partition skew, consumer lag and ingestion latency."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    isnotnull,
    struct,
    to_date,
)

from lakeferry.contracts import Contract
from lakeferry.functions.encoding import to_json_object
from lakeferry.functions.json_values import (
    JSON_FIELDS_COLUMN,
    is_json_object,
    variant_struct_schema,
    with_parsed_json,
    with_json_fields,
)
from lakeferry.functions.text import to_epoch_micros, try_decode_utf8
from lakeferry.operators.conform import with_event_time
from lakeferry.operators.quantiles import cumulative_counts, percentiles
from lakeferry.operators.reuse import materialize
from lakeferry.operators.running import with_preceding_max, offset_block
from lakeferry.shop import BROKER_DATASETS, SALES, filter_by_topic
from lakeferry.sources.tables import read_table
from lakeferry.sources.topics import TOPIC_PARTITION_COLUMNS

_HOUR_IN_MICROS = 3_600_000_000


def profile_partitions(messages: DataFrame) -> DataFrame:
    """Compute volume, key counts, offset gaps, out-of-order timestamps and skew for each topic partition.

    Skew is the partition's message count relative to the mean for its topic.
    """
    partition_stats = messages.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        expr("count(*) AS messages"),
        expr("coalesce(sum(length(msg_value)), 0) AS value_bytes"),
        expr("count_if(msg_key IS NULL) AS null_keys"),
        expr("count(DISTINCT msg_key) AS distinct_keys"),
        expr("min(msg_offset) AS first_offset"),
        expr("max(msg_offset) AS last_offset"),
    )
    timestamps = messages.select(*TOPIC_PARTITION_COLUMNS, "msg_offset", "broker_ts")
    previous = {"previous": struct("msg_offset", "broker_ts")}
    out_of_order_counts = (
        with_preceding_max(
            timestamps,
            previous,
            TOPIC_PARTITION_COLUMNS,
            offset_block("msg_offset"),
            ["msg_offset"],
        )
        .groupBy(*TOPIC_PARTITION_COLUMNS)
        .agg(expr("count_if(broker_ts < previous.broker_ts) AS backward_stamps"))
    )
    return partition_stats.join(
        out_of_order_counts, TOPIC_PARTITION_COLUMNS
    ).selectExpr(
        *partition_stats.columns,
        "last_offset - first_offset - (messages - 1) AS skipped_offsets",
        "backward_stamps",
        "messages / avg(messages) OVER (PARTITION BY topic) AS skew",
    )


def topic_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the partitions of all topics."""
    return profile_partitions(read_table(spark, data_dir, "topic_messages"))


def check_message_keys(messages: DataFrame, contract: Contract) -> DataFrame:
    """Count records whose message key differs from the payload's primary key, per partition of a contract's topic.

    Compaction and upserts use the message key while silver tables use the payload, so they diverge when the
    key is missing (`keyless`), is not a JSON object (`foreign_key`) or has different values (`mismatched_key`).
    """
    keys = contract.primary_keys
    keyed_messages = with_parsed_json(
        filter_by_topic(messages, contract),
        "key",
        try_decode_utf8(col("msg_key")),
        variant_struct_schema(keys),
    )
    records = with_json_fields(
        keyed_messages, try_decode_utf8(col("msg_value")), keys
    ).filter(is_json_object())

    def serialize_key(struct_column: str) -> Column:
        return to_json_object({name: col(struct_column)[name] for name in keys})

    return records.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        expr("count(*) AS records"),
        expr("count_if(coalesce(length(msg_key), 0) = 0) AS keyless"),
        expr("count_if(length(msg_key) > 0 AND key IS NULL) AS foreign_key"),
        count_if(
            isnotnull("key")
            & (serialize_key("key") != serialize_key(JSON_FIELDS_COLUMN))
        ).alias("mismatched_key"),
    )


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that message keys match the payload's primary key for every topic with a contract."""
    messages = read_table(spark, data_dir, "topic_messages")
    return reduce(
        DataFrame.union,
        (
            check_message_keys(messages, contract)
            for contract in BROKER_DATASETS.values()
        ),
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's committed offset and lag on every partition of the topics it commits to.

    Offsets have gaps, so lag requires counting messages. They are counted once for all groups, in offset
    ranges bounded by the groups' committed offsets.
    """
    group_offsets = materialize(
        commits.groupBy("group_id", *TOPIC_PARTITION_COLUMNS).agg(
            expr(
                "max(struct(committed_at, next_offset)).next_offset AS committed_offset"
            ),
            expr("max(next_offset) AS highest_commit"),
        )
    )
    range_boundaries = materialize(
        group_offsets.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
            collect_set("committed_offset").alias("stands")
        )
    )
    offset_ranges = (
        messages.join(range_boundaries, TOPIC_PARTITION_COLUMNS, "left")
        .groupBy(
            *TOPIC_PARTITION_COLUMNS,
            expr(
                "array_max(filter(stands, stand -> stand <= msg_offset)) AS stretch_start"
            ),
        )
        .agg(
            expr("count(*) AS messages"),
            expr("min(broker_ts) AS oldest"),
            expr("max(msg_offset) AS last"),
        )
    )
    is_pending = "committed_offset IS NULL OR stretch_start >= committed_offset"
    return (
        offset_ranges.join(
            group_offsets.select("group_id", "topic").distinct(), "topic"
        )
        .join(group_offsets, ["group_id", *TOPIC_PARTITION_COLUMNS], "left")
        .groupBy("group_id", *TOPIC_PARTITION_COLUMNS, "committed_offset")
        .agg(
            expr("max(last) + 1 AS end_offset"),
            expr(f"sum(if({is_pending}, messages, 0)) AS pending"),
            expr(f"min(oldest) FILTER (WHERE {is_pending}) AS oldest_pending_ts"),
            expr("coalesce(max(highest_commit) > committed_offset, false) AS rewound"),
        )
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lag per consumer group and topic partition."""
    return compute_consumer_lag(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "consumer_commits"),
    )


def compute_daily_latency(messages: DataFrame, contract: Contract) -> DataFrame:
    """Compute exact percentiles of event-to-broker latency, in microseconds, for each arrival date."""
    events = with_event_time(
        filter_by_topic(messages, contract),
        try_decode_utf8(col("msg_value")),
        contract.event_time,
    )
    latencies = events.filter("event_time IS NOT NULL").select(
        to_date("broker_ts").alias("broker_date"),
        (to_epoch_micros("broker_ts") - to_epoch_micros("event_time")).alias("latency"),
    )
    return (
        cumulative_counts(latencies, ["broker_date"], "latency")
        .groupBy("broker_date")
        .agg(
            F.sum("rows").alias("messages"),
            *percentiles("latency", {"p50_us": 50, "p95_us": 95, "p99_us": 99}),
            F.max("latency").alias("max_us"),
            expr(f"sum(if(latency > {_HOUR_IN_MICROS}, rows, 0)) AS over_one_hour"),
        )
    )


def ingestion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion latency from the point of sale to the sales topic."""
    return compute_daily_latency(read_table(spark, data_dir, "topic_messages"), SALES)
