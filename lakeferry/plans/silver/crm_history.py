"""Derive a change feed and SCD Type 2 history from successive full CRM exports.

Windows run over one customer's exports or over the list of exports, so they hold at most one row per export.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    max_by,
    struct,
    when,
)

from lakeferry.operators.latest import get_latest_records
from lakeferry.operators.reuse import materialize
from lakeferry.shop import CUSTOMER_ATTRIBUTES, CUSTOMERS
from lakeferry.sources.tables import read_table
from lakeferry.storage.lake import Lake

TRACKED_ATTRIBUTES = ["city", "occupation", "email"]


def _build_export_history(crm: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the last `record` per customer id and export.

    `before` is the customer's record in the previous export, `next_export` is the next export's timestamp,
    and `stays` is false if the id is missing from the next export.
    """
    export_window = Window.orderBy("exported_at")
    exports = (
        crm.select("exported_at")
        .distinct()
        .withColumn("previous_export", lag("exported_at").over(export_window))
        .withColumn("next_export", lead("exported_at").over(export_window))
    )
    records = crm.select(
        "customer_id", "exported_at", "record_no", struct(*attributes).alias("record")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("exported_at")
    in_previous_export = lag("exported_at").over(customer_window) == col(
        "previous_export"
    )
    return (
        get_latest_records(
            records.filter("customer_id IS NOT NULL"),
            ["customer_id", "exported_at"],
            ["record_no"],
        )
        .join(materialize(exports), "exported_at")
        .withColumn(
            "before", when(in_previous_export, lag("record").over(customer_window))
        )
        .withColumn(
            "stays",
            lead("exported_at").over(customer_window).eqNullSafe(col("next_export")),
        )
    )


def compute_export_changes(crm: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes between consecutive exports."""
    changed_fields = ", ".join(
        f"if(before.{name} <=> record.{name}, NULL, '{name}')"
        for name in CUSTOMER_ATTRIBUTES
    )
    changes = _build_export_history(crm, CUSTOMER_ATTRIBUTES).selectExpr(
        "customer_id",
        f"""stack(3,
            before IS NULL,   exported_at, 'insert', '',
            before != record, exported_at, 'update', concat_ws(',', {changed_fields}),
            NOT stays,        next_export, 'delete', ''
        ) AS (happened, exported_at, change_type, changed_fields)""",
    )
    return changes.filter("happened").select(
        "exported_at", "customer_id", "change_type", "changed_fields"
    )


def crm_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the CRM's full exports into a change feed."""
    return compute_export_changes(read_table(spark, data_dir, CUSTOMERS.entity))


def build_customer_versions(crm: DataFrame) -> DataFrame:
    """Build one row per run of consecutive exports in which a customer is present with the same tracked attributes."""
    customer_window = Window.partitionBy("customer_id").orderBy("exported_at")
    version_no = (
        count_if(expr("NOT before <=> record")).over(customer_window).cast("int")
    )
    return (
        _build_export_history(crm, TRACKED_ATTRIBUTES)
        .select(
            "customer_id",
            version_no.alias("version_no"),
            "record.*",
            "exported_at",
            "next_export",
        )
        .groupBy("customer_id", "version_no", *TRACKED_ATTRIBUTES)
        .agg(
            F.min("exported_at").alias("valid_from"),
            max_by("next_export", "exported_at").alias("valid_to"),
        )
        .withColumn("is_current", isnull("valid_to"))
    )


def customer_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store the SCD Type 2 customer dimension, with validity intervals."""
    versions = build_customer_versions(read_table(spark, data_dir, CUSTOMERS.entity))
    return Lake(spark, lake_dir).store("silver/customer_history", versions)
