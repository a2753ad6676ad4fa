"""Topic ingestion with offset-to-line lineage, auditable from the lake's own metadata."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, posexplode

from lakeferry.plans.bronze.audits import compare_counts, find_gaps_and_overlaps
from lakeferry.plans.topics.monitoring import compute_consumer_lag
from lakeferry.shop import SALES, filter_by_topic
from lakeferry.sources.tables import read_table, stream_table
from lakeferry.sources.topics import TOPIC_PARTITION_COLUMNS
from lakeferry.storage.lake import Lake
from lakeferry.streaming.landing import LandingSink, get_topic_contracts
from lakeferry.streaming.replay import Parts

LANDING_AUDIT_PATH = "audit/landing"


def trace_messages(landing: LandingSink) -> DataFrame:
    """Return each consumed message with its line read back from bronze, or nulls if it was quarantined."""
    offset_index = landing.objects().select(
        *TOPIC_PARTITION_COLUMNS,
        "object_path",
        posexplode("offsets").alias("before", "msg_offset"),
    )
    lines = landing.lake.bronze.numbered_lines(landing.contract.prefix)
    landed = offset_index.withColumn("line_no", expr("before + 1L")).join(
        lines, ["object_path", "line_no"], "left"
    )
    consumed = landed.unionByName(
        landing.set_aside().select(*TOPIC_PARTITION_COLUMNS, "msg_offset"),
        allowMissingColumns=True,
    )
    return consumed.join(landing.positions(), TOPIC_PARTITION_COLUMNS).selectExpr(
        *TOPIC_PARTITION_COLUMNS,
        "msg_offset",
        "object_path",
        "line_no",
        "line",
        "next_offset AS committed_offset",
    )


def audit_landing(messages: DataFrame, landing: LandingSink) -> DataFrame:
    """Audit a dataset written by `LandingSink` against its source topic, per partition.

    Counts come from `compare_counts` and exclude quarantined messages. `gaps` and `overlaps` count the
    offset ranges covered by no write or by multiple writes; offsets skipped by the broker also show up
    as gaps. `pending` is the consumer group lag.
    """
    contract = landing.contract
    topic_messages = filter_by_topic(messages, landing.contract)
    expected_messages = topic_messages.join(
        landing.set_aside(), [*TOPIC_PARTITION_COLUMNS, "msg_offset"], "left_anti"
    )
    counts = compare_counts(
        expected_messages, landing.lake.bronze.lines(contract.prefix), [contract]
    )

    # Unless objects hold consecutive offsets, their ranges interleave across dates, so check batch ranges instead.
    batch_ranges = landing.commits().selectExpr(
        *TOPIC_PARTITION_COLUMNS,
        "first_offset AS min_offset",
        "last_offset AS max_offset",
    )
    anomalies = find_gaps_and_overlaps(
        landing.objects() if landing.consecutive else batch_ranges,
        TOPIC_PARTITION_COLUMNS,
    )
    anomaly_counts = anomalies.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        *(expr(f"count_if(kind = '{k}') AS {k}s") for k in ("gap", "overlap"))
    )
    consumer_lag = compute_consumer_lag(topic_messages, landing.commits()).select(
        *TOPIC_PARTITION_COLUMNS, "committed_offset", "pending"
    )
    return (
        counts.join(anomaly_counts, TOPIC_PARTITION_COLUMNS, "left")
        .fillna(0, ["gaps", "overlaps"])
        .join(consumer_lag, TOPIC_PARTITION_COLUMNS, "left")
    )


def traceable_topic_landing(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest topics into objects of consecutive offsets, committing consumer group offsets after each batch.

    Stores the `audit_landing` report for every topic and returns the combined `trace_messages` output.
    """
    lake, splitter = Lake(spark, lake_dir), Parts(2)
    messages = read_table(spark, data_dir, "topic_messages")
    sinks = [
        LandingSink(lake, contract, SALES.event_time, consecutive=True)
        for contract in get_topic_contracts(messages)
    ]
    stream = stream_table(spark, data_dir, "topic_messages", batch_bytes=None)
    splitter.replay(
        [
            sink.consumer(filter_by_topic(stream, sink.contract), splitter)
            for sink in sinks
        ]
    )
    lake.store(
        LANDING_AUDIT_PATH,
        reduce(DataFrame.union, (audit_landing(messages, sink) for sink in sinks)),
    )
    return reduce(DataFrame.union, map(trace_messages, sinks))
