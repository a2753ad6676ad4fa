"""Recover data that incremental ingestion missed: backfill late-arriving rows or fully reload a dataset."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakeferry.functions.json_values import (
    json_string,
    get_json_field,
    with_json_fields,
)
from lakeferry.functions.paths import relative_folder
from lakeferry.operators.reuse import materialize
from lakeferry.plans.bronze.rewrite import compact
from lakeferry.plans.ingestion.dataset import Ingestion, above_mark
from lakeferry.shop import SALES, filter_by_prefix
from lakeferry.sources.literals import literal
from lakeferry.sources.tables import read_settings_files, read_table
from lakeferry.storage.lake import Lake

log = logging.getLogger(__name__)

LOOKBACK_WINDOW = timedelta(days=30)


def backfill(
    ingestion: Ingestion,
    table: DataFrame,
    lookback: timedelta,
    elsewhere: DataFrame | None = None,
) -> DataFrame:
    """Land rows in the `lookback` window up to the watermark whose string keys are in neither bronze nor `elsewhere`.

    These rows arrived at the source after the watermark had passed their event time. Exact duplicates
    are dropped and the watermark is unchanged. Returns the appended rows.
    """
    contract = ingestion.contract
    watermark = ingestion.mark()
    keys = list(contract.primary_keys)
    # Land any messages an interrupted run left in the topic, so they aren't treated as missing.
    ingestion.land()
    landed = ingestion.lake.bronze.lines(contract.prefix).select("line")
    if elsewhere is not None:
        landed = landed.union(elsewhere.select("line"))
    landed_keys = with_json_fields(landed, col("line"), keys).select(
        *(json_string(get_json_field(k)).alias(k) for k in keys)
    )

    lookback_rows = above_mark(table, contract, watermark - lookback).filter(
        col(contract.watermark.column) <= literal(watermark)
    )
    candidates = lookback_rows.dropna(subset=keys).select(*contract.columns).distinct()
    unmatched = candidates.join(
        materialize(landed_keys.dropna().distinct()), keys, "left_anti"
    )
    late_rows = materialize(unmatched.select(*contract.columns))
    ingestion.land(expected=ingestion.publish_rows(late_rows))
    return late_rows


def late_rows_backfill(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    contract: Contract = SALES,
) -> DataFrame:
    """Backfill sales from the 30 days before the saved watermark that both the legacy loader and this lake missed."""
    ingestion = Ingestion(contract, Lake(spark, lake_dir))
    ingestion.adopt_state(read_settings_files(spark, data_dir, "state_files"))
    legacy_lines = filter_by_prefix(
        read_table(spark, data_dir, "bronze_lines"), contract
    )
    return backfill(
        ingestion,
        read_table(spark, data_dir, contract.entity),
        LOOKBACK_WINDOW,
        elsewhere=legacy_lines,
    )


def dataset_reset_reload(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Reset the sales dataset, reload it from the source, and return each folder's line count before and after.

    A new lake first imports the legacy loader's lines and state, so that the originals stay untouched.
    """
    lake = Lake(spark, lake_dir)
    if not lake.bronze.exists():
        # Compaction reads back its output files, so it already provides line counts per folder.
        counts_before = compact(read_table(spark, data_dir, "bronze_lines"), lake)
        Ingestion(SALES, lake).adopt_state(
            read_settings_files(spark, data_dir, "state_files")
        )
    else:
        counts_before = _get_folder_line_counts(lake)

    superseded = lake.bronze.reset(SALES.prefix)
    log.info(
        "the sales now land in %s; no longer read: %s",
        lake.bronze.location(SALES.prefix),
        ", ".join(superseded),
    )
    ingestion = Ingestion(SALES, lake)
    ingestion.land(
        expected=ingestion.publish_table(read_table(spark, data_dir, SALES.entity))
    )

    counts_before = counts_before.selectExpr(
        "folder", "line_count AS lines_before", "0L AS lines_after"
    )
    counts_after = _get_folder_line_counts(lake).selectExpr(
        "folder", "0L AS lines_before", "line_count AS lines_after"
    )
    return (
        counts_before.union(counts_after)
        .groupBy("folder")
        .agg(
            F.sum("lines_before").alias("lines_before"),
            F.sum("lines_after").alias("lines_after"),
        )
    )


def _get_folder_line_counts(lake: Lake) -> DataFrame:
    """Return the `folder` of each current bronze line, with a `line_count` of 1 for the caller to sum."""
    return lake.bronze.lines().select(
        relative_folder("object_path").alias("folder"), lit(1).alias("line_count")
    )
