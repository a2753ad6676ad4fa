"""Tests for sources, using real files and a real JDBC database. The malformed files are synthetic."""

import json
import os
from dataclasses import replace
from datetime import datetime, timezone

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import concat, lit

from lakeferry.contracts import parse_contract
from lakeferry.shop import SALES
from lakeferry.sources.literals import create_local_dataframe
from lakeferry.sources.text_files import read_file_lines
from lakeferry.sources.topics import FolderTopic, KafkaTopic, from_kafka, to_kafka
from lakeferry.storage.files import unique_name
from tests.compare import assert_same_rows, list_data_files, records, rows
from tests.odd_shop import make_watermark_config, make_contract_yaml

START_TIME = datetime(2023, 1, 1)
ITEM_FIELDS = {"id": "integer", "name": "string", "updated_at": "timestamp"}
UPDATED_AT_WATERMARK_LOAD = make_watermark_config(
    "updated_at", "timestamp", str(START_TIME)
)


@pytest.fixture
def database_url(spark):
    """Return the JDBC URL of an in-memory database in Spark's JVM, using the bundled Derby engine."""
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    return f"jdbc:derby:memory:{unique_name('shop')};create=true"


def insert_items(spark, url, items):
    create_local_dataframe(
        spark, items, "id int, name string, updated_at timestamp_ntz"
    ).write.jdbc(url, "items", mode="append")


def make_item_contract(url, load_config=None):
    source_config = {"db_type": "derby", "url": url, "connections": 4}
    return parse_contract(
        make_contract_yaml("items", ITEM_FIELDS, ["id"], source_config, load_config)
    )


def test_line_numbers_are_continuous_across_file_splits(
    spark, tmp_path, spark_settings
):
    (tmp_path / "big.csv").write_text("".join(f"line {n}\n" for n in range(1, 3001)))
    spark_settings(
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines_df = read_file_lines(spark, str(tmp_path / "*.csv"))
    assert_same_rows(
        lines_df.select("line_no", "line"), [(n, f"line {n}") for n in range(1, 3001)]
    )


def test_folder_topic_partitions_by_key_with_increasing_offsets(spark, lake_dir):
    topic = FolderTopic(spark, "items", lake_dir)
    assert topic.read().isEmpty()
    keys_df = spark.range(0, 60, numPartitions=3).selectExpr(
        "string(id % 20) AS msg_key"
    )
    for value in ("first", "second"):
        assert topic.publish(keys_df.withColumn("msg_value", lit(value))) == 60
    messages = sorted(records(topic.read()), key=lambda m: m.msg_offset)
    assert [m.msg_value for m in messages] == [b"first"] * 60 + [b"second"] * 60
    assert len({m.msg_offset for m in messages}) == 120
    assert len({(m.msg_key, m.partition_id) for m in messages}) == 20
    assert {m.partition_id for m in messages} == {0, 1, 2}


def test_kafka_options_use_contract_flush_thresholds_and_reset_timestamp(spark):
    contract = replace(SALES, brokers="broker.invalid:9092")
    options = KafkaTopic(spark, contract).stream_options()
    assert (options["minOffsetsPerTrigger"], options["maxTriggerDelay"]) == (
        "1000",
        "30s",
    )
    assert options["startingOffsets"] == "earliest"
    reset_options = KafkaTopic(
        spark, contract, since=datetime.fromtimestamp(7, timezone.utc)
    ).read_options()
    assert (
        reset_options["startingTimestamp"] == "7000"
        and "startingOffsets" not in reset_options
    )


def test_kafka_options_start_from_group_offsets_and_limit_batch_size(spark):
    contract = replace(SALES, brokers="broker.invalid:9092")
    options = KafkaTopic(spark, contract, positions={0: 17, 1: -2}).stream_options()
    assert json.loads(options["startingOffsets"]) == {SALES.topic: {"0": 17, "1": -2}}
    assert int(options["maxOffsetsPerTrigger"]) > SALES.flush_count


def test_messages_round_trip_through_kafka_schema(spark):
    sent_df = to_kafka(
        spark.sql(
            "SELECT 'k' AS msg_key, 'v' AS msg_value, map('file', 'a.csv') AS headers"
        )
    )
    assert dict(sent_df.dtypes) == dict(
        key="binary", value="binary", headers="array<struct<key:string,value:binary>>"
    )
    received_df = sent_df.withColumn(
        "headers", concat("headers", "headers")
    ).selectExpr(
        "*",
        "'t' AS topic",
        "2 AS partition",
        "5L AS offset",
        "TIMESTAMP'2023-01-01' AS timestamp",
    )
    assert rows(from_kafka(received_df)) == [
        ("t", 2, 5, b"k", b"v", START_TIME, [("file", "a.csv")])
    ]


def test_publish_partitions_messages_without_sorting(spark, lake_dir, monkeypatch):
    table = unique_name("divided").replace("-", "_")
    plans = []
    original_write = DataFrameWriter.parquet
    spark.sql(
        f"CREATE TABLE {table} (n bigint, part bigint) USING parquet PARTITIONED BY (part)"
    )

    def explain_and_write(writer, path):
        plans.append(
            spark.sql(f"EXPLAIN INSERT INTO {table} SELECT id, id % 3 FROM range(9)")
            .first()
            .plan
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    messages_df = spark.range(100, numPartitions=1).selectExpr(
        "string(id) AS msg_key", "'{}' AS msg_value"
    )
    assert FolderTopic(spark, "t", lake_dir).publish(messages_df) == 100
    assert "WriteFiles" in plans[0] and "Sort" not in plans[0]
    assert [path.parent.name for path in list_data_files(lake_dir)] == [
        f"partition={n}" for n in range(3)
    ]
