"""Reconcile bronze data against its source topics and tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    shiftright,
    substring_index,
    to_date,
    when,
)

from lakeferry.contracts import Contract
from lakeferry.functions.paths import parse_offset_range
from lakeferry.operators.conform import (
    has_required_fields,
    drop_optional_fields,
    with_contract_fields,
)
from lakeferry.operators.reuse import materialize
from lakeferry.operators.running import with_preceding_max, running_sum
from lakeferry.shop import BROKER_DATASETS, SALES, filter_by_prefix
from lakeferry.sources.tables import read_table
from lakeferry.sources.topics import TOPIC_PARTITION_COLUMNS
from lakeferry.storage.lake import Lake


def compare_counts(
    messages: DataFrame, lines: DataFrame, contracts: Iterable[Contract]
) -> DataFrame:
    """Compare produced message counts with landed line counts per topic partition.

    Objects with no partition ID in their name are counted under a null partition.
    """
    topic = coalesce(
        *(when(col("object_path").startswith(c.prefix), c.topic) for c in contracts)
    )
    objects = lines.groupBy("object_path").agg(count("*").alias("landed"))
    landed = objects.withColumns(
        {
            "topic": topic,
            "partition_id": parse_offset_range("object_path")["partition_id"],
        }
    )
    produced = messages.groupBy(*TOPIC_PARTITION_COLUMNS).agg(
        count("*").alias("produced")
    )
    return (
        produced.unionByName(
            landed.filter("topic IS NOT NULL"), allowMissingColumns=True
        )
        .groupBy(*TOPIC_PARTITION_COLUMNS)
        .agg(
            expr("coalesce(sum(produced), 0) AS produced"),
            expr("coalesce(sum(landed), 0) AS landed"),
            expr("count(object_path) AS objects"),
        )
        .selectExpr(
            "*", "produced - landed AS difference", "landed >= produced AS drained"
        )
    )


def produced_landed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile produced message counts with landed line counts for each topic partition."""
    messages = read_table(spark, data_dir, "topic_messages")
    lines = read_table(spark, data_dir, "bronze_lines")
    return compare_counts(messages, lines, BROKER_DATASETS.values())


def object_offset_ranges(lines: DataFrame) -> DataFrame:
    """Parse `dataset`, partition ID and offset range from date-partitioned object paths, skipping invalid names."""
    return (
        lines.filter(col("object_path").contains("year="))
        .select("object_path")
        .distinct()
        .withColumns(
            {
                "dataset": substring_index("object_path", "year=", 1),
                **parse_offset_range("object_path"),
            }
        )
        .filter("partition_id IS NOT NULL AND min_offset <= max_offset")
    )


def offset_gaps(lines: DataFrame) -> DataFrame:
    """Find offset ranges covered by no object ('gap') or multiple objects ('overlap'), based on object names."""
    return find_gaps_and_overlaps(
        object_offset_ranges(lines), ["dataset", "partition_id"]
    )


def find_gaps_and_overlaps(offset_ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find maximal contiguous gaps and overlaps among inclusive `min_offset` to `max_offset` ranges.

    A running sum over the endpoints counts the ranges covering each interval, so ranges are never exploded.
    """
    block = shiftright("after", 24)
    endpoints = offset_ranges.selectExpr(
        *keys, "stack(2, min_offset - 1, 1, max_offset, -1) AS (after, change)"
    )
    deltas = materialize(
        endpoints.groupBy(*keys, "after")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )
    coverage = running_sum(deltas, {"claims": col("change")}, keys, block, ["after"])
    # An interval ends wherever coverage changes between zero, one and multiple ranges.
    transitions = coverage.withColumn(
        "ending", expr("least(claims - change, 2)")
    ).filter("ending != least(claims, 2)")
    intervals = with_preceding_max(
        transitions, {"previous": col("after")}, keys, block, ["after"]
    )
    return intervals.filter("previous IS NOT NULL AND ending != 1").selectExpr(
        *keys,
        "previous + 1 AS first_offset",
        "after AS last_offset",
        "after - previous AS offset_count",
        "if(ending = 0, 'gap', 'overlap') AS kind",
    )


def bronze_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that are missing or duplicated in bronze."""
    return offset_gaps(read_table(spark, data_dir, "bronze_lines"))


def compare_record_counts(
    source: DataFrame, lines: DataFrame, contract: Contract
) -> DataFrame:
    """Count `source_rows` and `bronze_rows` per distinct record, keyed by the typed values of its required fields."""
    key_columns = contract.required
    bronze = with_contract_fields(
        filter_by_prefix(lines, contract), col("line"), drop_optional_fields(contract)
    )
    combined = source.selectExpr(*key_columns, "true AS in_source").union(
        bronze.selectExpr(*key_columns, "false")
    )
    return (
        combined.filter(has_required_fields(contract))
        .groupBy(*key_columns)
        .agg(
            expr("count_if(in_source) AS source_rows"),
            expr("count_if(NOT in_source) AS bronze_rows"),
        )
    )


def source_bronze_reconciliation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Reconcile source sales with bronze record by record, store the mismatches and return daily totals."""
    sales = read_table(spark, data_dir, SALES.entity)
    lines = read_table(spark, data_dir, "bronze_lines")
    records = materialize(compare_record_counts(sales, lines, SALES)).selectExpr(
        "*",
        "least(source_rows, bronze_rows) AS matched",
        "greatest(source_rows - bronze_rows, 0) AS missing",
        "greatest(bronze_rows - source_rows, 0) AS surplus",
    )
    Lake(spark, lake_dir).table("audit/unreconciled_sales").replace(
        records.filter("source_rows != bronze_rows")
    )
    totals = (
        F.sum(name).alias(name)
        for name in ("source_rows", "bronze_rows", "matched", "missing", "surplus")
    )
    return records.groupBy(to_date("invoicedate").alias("sale_date")).agg(*totals)
