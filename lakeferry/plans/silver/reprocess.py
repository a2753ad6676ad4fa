"""Repair quarantined sales messages and merge them into silver."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    isnull,
    lit,
    replace,
    struct,
    when,
)

from lakeferry.contracts import Contract
from lakeferry.functions.json_values import (
    json_integer_or_digits,
    json_string,
    json_typed,
)
from lakeferry.functions.text import month_first_to_time, to_decimal, try_decode_utf8
from lakeferry.operators.conform import FieldReaders, split_by_contract
from lakeferry.shop import SALES, filter_by_topic
from lakeferry.sources.tables import read_table
from lakeferry.storage.lake import Lake
from lakeferry.storage.table import Table

REPROCESSED_SALES = "silver/reprocessed_sales"
REPAIRABLE_MESSAGES = "quarantine/repairable_sales"

_POSITION_COLUMNS = ["partition_id", "msg_offset"]
_MERGE_ORDER_COLUMNS = ["msg_offset", "partition_id"]


def build_lenient_readers(contract: Contract) -> FieldReaders:
    """Build readers for required fields that also accept quoted integers, pound signs and month-first timestamps."""

    def parse_field(value: Column, spark_type: str) -> Column:
        if spark_type == "int":
            return json_integer_or_digits(value, signed=True)
        if spark_type == "timestamp_ntz":
            return coalesce(
                json_typed(value, spark_type), month_first_to_time(json_string(value))
            )
        if spark_type.startswith("decimal"):
            amount_text = replace(json_string(value), lit("£"))
            return coalesce(
                json_typed(value, spark_type), to_decimal(amount_text, spark_type)
            )
        return json_typed(value, spark_type)

    return {
        f.name: partial(parse_field, spark_type=f.spark_type)
        for f in contract.fields
        if f.name in contract.required
    }


def reprocess(quarantine: Table, silver: Table, contract: Contract) -> int:
    """Merge unresolved messages that pass contract validation after repair, and return their count.

    Invalid UTF-8 is decoded as Latin-1. A repaired message never overwrites a later one. Messages
    are marked `resolved` only after the merge, which is idempotent.
    """
    unresolved = quarantine.read().filter("NOT resolved")
    text = coalesce(
        try_decode_utf8(col("msg_value")), decode("msg_value", "ISO-8859-1")
    )
    decoded = unresolved.select(
        *_POSITION_COLUMNS, struct("*").alias("_message"), text.alias("_text")
    )
    repaired, _ = split_by_contract(
        decoded, "_text", contract, build_lenient_readers(contract)
    )
    if count := repaired.count():
        _merge(silver, repaired, contract)
        quarantine.merge(
            repaired.select("_message.*").withColumn("resolved", lit(True)),
            _POSITION_COLUMNS,
            ["resolved"],
        )
    return count


def quarantine_reprocess(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    contract: Contract = SALES,
) -> DataFrame:
    """Repair the sales topic's quarantined messages and merge them into its silver table.

    On the first run, both tables are initialised from the topic. Returns the silver rows, each with its
    `outcome` relative to that initial load: 'inserted', 'replaced' or 'kept'.
    """
    lake = Lake(spark, lake_dir)
    silver = lake.table(REPROCESSED_SALES)
    quarantine = lake.table(REPAIRABLE_MESSAGES)
    if not silver.exists():
        messages = filter_by_topic(
            read_table(spark, data_dir, "topic_messages"), contract
        )
        accepted, rejected = split_by_contract(messages, "msg_value", contract)
        quarantine.replace(rejected.withColumn("resolved", lit(False)))
        _merge(silver, accepted, contract)
    reprocess(quarantine, silver, contract)

    keys = list(contract.primary_keys)
    position = struct(*_POSITION_COLUMNS)
    baseline = silver.read(version=1).select(*keys, position.alias("_first"))
    outcome = (
        when(isnull("_first"), "inserted")
        .when(position == col("_first"), "kept")
        .otherwise("replaced")
    )
    return (
        silver.read()
        .join(baseline, keys, "left")
        .select(*contract.columns, *_POSITION_COLUMNS, outcome.alias("outcome"))
    )


def _merge(silver: Table, records: DataFrame, contract: Contract) -> None:
    silver.merge(
        records.select(*contract.columns, *_POSITION_COLUMNS),
        contract.primary_keys,
        _MERGE_ORDER_COLUMNS,
    )
