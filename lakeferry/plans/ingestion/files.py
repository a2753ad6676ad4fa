"""Jobs that ingest raw source files without cleaning them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, from_json, inline, size

from lakeferry.functions.json_values import json_typed, with_parsed_json
from lakeferry.plans.ingestion.dataset import Ingestion
from lakeferry.shop import CUSTOMERS, POS_EXPORTS, pos_delimiter
from lakeferry.sources.tables import read_table
from lakeferry.storage.lake import Lake


def crm_json_file_ingest(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    flush_count: int = CUSTOMERS.flush_count,
) -> DataFrame:
    """Publish and land every customer object in the CRM JSON files, at most `flush_count` per output file.

    Returns one row per message: its source file and array index, the contract fields whose values match
    the declared type, and the object's field count (`members`).
    """
    ingestion = Ingestion(
        replace(CUSTOMERS, flush_count=flush_count), Lake(spark, lake_dir)
    )
    ingestion.land(
        expected=ingestion.publish_json_files(read_table(spark, data_dir, "crm_files"))
    )
    messages = with_parsed_json(
        ingestion.topic.read(),
        "record",
        col("msg_value").cast("string"),
        "map<string,variant>",
    )
    return messages.select(
        expr("headers.file AS file_path"),
        expr("int(headers.element_no) AS element_no"),
        *(
            json_typed(col("record")[f.name], f.spark_type).alias(f.name)
            for f in CUSTOMERS.fields
        ),
        size("record").alias("members"),
    )


def csv_file_ingest(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    flush_count: int = POS_EXPORTS.flush_count,
) -> DataFrame:
    """Publish and land the POS CSV exports as strings, taking column names from each file's header.

    Returns one row per message: its source file and line number, the contract fields present in the
    header, the header's field count, and the number of extra fields in the line.
    """
    ingestion = Ingestion(
        replace(POS_EXPORTS, flush_count=flush_count), Lake(spark, lake_dir)
    )
    lines = read_table(spark, data_dir, "export_lines")
    ingestion.land(expected=ingestion.publish_csv_files(lines, pos_delimiter()))
    string_schema = ", ".join(f"{name} string" for name in POS_EXPORTS.columns)
    return ingestion.topic.read().select(
        expr("headers.file AS file_name"),
        expr("bigint(headers.line_no) AS line_no"),
        inline(array(from_json(col("msg_value").cast("string"), string_schema))),
        expr("int(headers.header_fields) AS header_fields"),
        expr(
            "greatest(int(headers.fields) - int(headers.header_fields), 0) AS surplus_fields"
        ),
    )
