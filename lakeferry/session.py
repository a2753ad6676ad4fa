"""Spark session setup and the configuration that jobs rely on."""

from __future__ import annotations

import re
import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# These settings are required for correct results.
REQUIRED_SETTINGS = {
    # Timestamps are timezone-naive, and duplicate JSON keys resolve to the last value.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # In Spark 4.1, nested unions can report an incorrect output partitioning, which splits groups across partitions.
    "spark.sql.unionOutputPartitioning": "false",
}

DEFAULTS = {
    # Without this, AQE skips skew join optimization when the next step groups by the join keys.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoids a sort in tasks that write to fewer directories than this, such as one per topic partition.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session, plus any tuning defaults the user has not set."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("lakeferry").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    if master is not None:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
