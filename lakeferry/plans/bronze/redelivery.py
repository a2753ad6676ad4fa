"""Backfill offset gaps in bronze from the messages still retained in the topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from lakeferry.contracts import Contract
from lakeferry.operators.reuse import materialize
from lakeferry.operators.running import with_preceding_max, offset_block
from lakeferry.plans.bronze.audits import object_offset_ranges, find_gaps_and_overlaps
from lakeferry.shop import BROKER_DATASETS, SALES, filter_by_topic
from lakeferry.sources.tables import read_table
from lakeferry.sources.topics import TOPIC_PARTITION_COLUMNS
from lakeferry.storage.lake import Lake
from lakeferry.streaming.landing import batch_into_objects, get_rejected_messages
from lakeferry.streaming.runner import is_new_batch

_GAP_COLUMNS = [*TOPIC_PARTITION_COLUMNS, "first_offset", "last_offset"]


def find_messages_in_gaps(gaps: DataFrame, messages: DataFrame) -> DataFrame:
    """Return messages whose offsets fall within a gap, with the gap's `first_offset` and `last_offset`.

    A range join would compare each message with every gap in its partition. Instead, offsets are sorted
    together with the gap starts, block by block, and payloads are joined back only for offsets inside a gap.
    """
    gap_starts = gaps.selectExpr(
        *TOPIC_PARTITION_COLUMNS,
        "first_offset AS msg_offset",
        "struct(first_offset, last_offset) AS starting",
    )
    combined = messages.select(*TOPIC_PARTITION_COLUMNS, "msg_offset").unionByName(
        gap_starts, allowMissingColumns=True
    )
    order_by = ["msg_offset", isnull("starting")]
    forward_filled = with_preceding_max(
        combined,
        {"gap": col("starting")},
        TOPIC_PARTITION_COLUMNS,
        offset_block("msg_offset"),
        order_by,
    )
    matched = forward_filled.filter(
        "starting IS NULL AND msg_offset <= gap.last_offset"
    )
    gap_offsets = matched.select(*TOPIC_PARTITION_COLUMNS, "msg_offset", "gap.*")
    return messages.join(
        materialize(gap_offsets), [*TOPIC_PARTITION_COLUMNS, "msg_offset"]
    )


def redeliver(
    messages: DataFrame,
    lines: DataFrame,
    lake: Lake,
    contract: Contract,
    event_time: str | None,
) -> DataFrame:
    """Backfill a topic's offset gaps between the objects in `lines`, and return all gaps processed so far.

    A gap is recorded in the audit table only after its lines are written, and is then treated as covered.
    Retrying after an earlier failure is idempotent: it writes the same objects under the same names.
    """
    audit_table = lake.table(f"audit/{contract.entity}_redeliveries")
    quarantine = lake.table(f"quarantine/{contract.entity}_undeliverable")
    dated_lines = lines.filter(col("object_path").startswith(f"{contract.prefix}year="))
    object_ranges = object_offset_ranges(dated_lines).withColumn(
        "topic", lit(contract.topic)
    )
    covered_ranges = object_ranges.select(
        *TOPIC_PARTITION_COLUMNS, "min_offset", "max_offset"
    )
    if audit_table.exists():
        covered_ranges = covered_ranges.union(audit_table.read().select(*_GAP_COLUMNS))
    gaps = materialize(
        find_gaps_and_overlaps(covered_ranges, TOPIC_PARTITION_COLUMNS).filter(
            "kind = 'gap'"
        )
    )
    if audit_table.exists() and gaps.isEmpty():
        return audit_table.read()

    missing_messages = materialize(
        find_messages_in_gaps(gaps, filter_by_topic(messages, contract))
    )
    objects = batch_into_objects(
        missing_messages,
        contract,
        event_time,
        apart=("first_offset", "last_offset", "filed_on"),
    )
    written_objects = materialize(
        lake.bronze.put(contract.prefix, objects).select(*_GAP_COLUMNS, "object_path")
    )
    if is_new_batch(quarantine, audit_table.version()):
        quarantine.append(
            get_rejected_messages(missing_messages), batch_no=audit_table.version()
        )

    stored_lines = lake.bronze.lines(contract.prefix).join(
        written_objects, "object_path"
    )
    size_aggs = expr("count(*) AS landed"), expr(
        "sum(octet_length(line) + 1) AS byte_count"
    )
    landed = stored_lines.groupBy(*_GAP_COLUMNS).agg(*size_aggs)
    quarantined = (
        quarantine.read().groupBy(*_GAP_COLUMNS).agg(expr("count(*) AS quarantined"))
    )
    report = (
        gaps.join(landed, _GAP_COLUMNS, "left")
        .join(quarantined, _GAP_COLUMNS, "left")
        .fillna(0)
    )
    unavailable = "offset_count - landed - quarantined AS unavailable"
    return audit_table.append(
        report.selectExpr(
            *_GAP_COLUMNS, "landed", "byte_count", "quarantined", unavailable
        )
    ).read()


def topic_gap_redelivery(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill offsets the legacy loader lost, and return landed, quarantined and unavailable counts per gap."""
    lake = Lake(spark, lake_dir)
    messages = read_table(spark, data_dir, "topic_messages")
    lines = read_table(spark, data_dir, "bronze_lines")
    reports = (
        redeliver(messages, lines, lake, contract, SALES.event_time)
        for contract in BROKER_DATASETS.values()
    )
    return reduce(DataFrame.union, reports)
