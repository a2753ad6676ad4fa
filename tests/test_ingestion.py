"""Tests for ingestion output and for behavior on shutdown, reruns and invalid input."""

import json
import logging
import shutil
import threading
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from lakeferry.contracts import Contract, Field, Watermark
from lakeferry.plans import ingestion as jobs
from lakeferry.plans.bronze.rewrite import compact
from lakeferry.shop import SALES
from lakeferry.storage.lake import Lake
from tests import brute_force, odd_shop
from tests.compare import (
    assert_same_rows,
    get_bytes_read,
    read_data_lines,
    records,
    rows,
    read_stored_rows,
)

START = datetime(2023, 1, 1)

NUMBERS_CONTRACT = Contract(
    entity="numbers",
    source_type="rdbms",
    fields=(Field("id", "integer"),),
    primary_keys=("id",),
    topic="raw_numbers",
    prefix="bronze/numbers/",
    watermark=Watermark("id", "integer", "0"),
    flush_count=10,
)


def create_ids_df(spark, max_id):
    return spark.range(1, max_id + 1, numPartitions=2)


def get_landed_ids(ingestion):
    return sorted(row.id for row in records(ingestion.landed_records("id long")))


def assert_commits_match_topic(ingestion, rejected_values=()):
    messages = records(ingestion.topic.read())
    expected = []
    for partition in {m.partition_id for m in messages}:
        landed_by_offset = {
            m.msg_offset: m.msg_value not in rejected_values
            for m in messages
            if m.partition_id == partition
        }
        expected.append(
            (
                NUMBERS_CONTRACT.topic,
                partition,
                min(landed_by_offset),
                max(landed_by_offset) + 1,
                len(landed_by_offset),
                sum(landed_by_offset.values()),
            )
        )
    columns = (
        "topic",
        "partition_id",
        "first_offset",
        "next_offset",
        "consumed",
        "landed",
    )
    assert_same_rows(ingestion.landed.commits().select(*columns), expected)


def test_service_ingests_rows_above_watermark_and_detects_new_files_between_polls(
    spark, tmp_path, lake_dir
):
    class NonBlockingEvent(threading.Event):
        def wait(self, timeout=None):
            wait_timeouts.append(timeout)
            if len(wait_timeouts) == 2:
                add_sales(
                    "later",
                    [
                        (
                            "9",
                            "A1",
                            None,
                            1,
                            datetime(2025, 1, 1),
                            None,
                            None,
                            None,
                            START,
                        )
                    ],
                )

    def add_sales(name, sales):
        parquet_path = Path(
            odd_shop.write(tmp_path / name, {SALES.entity: sales}),
            f"{SALES.entity}.parquet",
        )
        shutil.copy(parquet_path, Path(data_dir, parquet_path.name, f"{name}.parquet"))

    tables = odd_shop.generate_tables()
    wait_timeouts = []
    sales = tables.pop(SALES.entity)
    data_dir = odd_shop.write(tmp_path / "data", tables)
    Path(data_dir, f"{SALES.entity}.parquet").mkdir()
    add_sales("first", sales)

    polls = records(
        jobs.continuous_ingestion_service(
            spark, data_dir, lake_dir, NonBlockingEvent(), poll_seconds=None
        )
    )
    rows_above_watermark = sum(
        bool(row[4] and row[4] > odd_shop.SAVED_WATERMARK) for row in sales
    )
    assert [poll.rows_landed for poll in polls] == [
        rows_above_watermark,
        0,
        1,
        0,
        0,
        0,
        0,
        0,
    ] and wait_timeouts == [30] * 7
    assert (
        polls[0].mark_before == odd_shop.SAVED_WATERMARK
        and polls[-1].stopped_by == "empty_polls"
    )
    assert (
        len(read_data_lines(f"{lake_dir}/{SALES.prefix}")) == rows_above_watermark + 1
    )


def test_failures_are_isolated_per_contract(spark, shop_dir, lake_dir):
    report_df = jobs.ingest_all_contracts(spark, shop_dir, lake_dir)
    sales = read_stored_rows(shop_dir, "retail_transactions")
    expected_counts = {
        "retail_transactions": sum(
            bool(row.invoicedate and row.invoicedate > odd_shop.SAVED_WATERMARK)
            for row in sales
        ),
        "customer_demographics": len(
            list(brute_force.iter_file_drop_objects(shop_dir))
        ),
        "tills": sum(
            row[0].endswith("_eu.csv") for row in brute_force.csv_file_ingest(shop_dir)
        ),
        "events": 5,
    }
    expected_failures = [
        "corrupt_state",
        "no_column",
        "no_table",
        "no_file",
        "no_reader",
    ]
    assert_same_rows(
        report_df.drop("message"),
        [(f"{name}.yaml", "done", count) for name, count in expected_counts.items()]
        + [(f"{name}.yaml", "failed", 0) for name in expected_failures]
        + [(f"{name}.yaml", "skipped", 0) for name in ("unreadable", "bad_format")],
    )
    assert len(read_data_lines(f"{lake_dir}/bronze")) == sum(expected_counts.values())
    assert sorted(path.name for path in Path(lake_dir, "state").iterdir()) == [
        "events",
        "retail_transactions",
    ]


def test_validation_report_lists_errors_per_contract(spark, shop_dir):
    report = {
        row.file_name: row.problems
        for row in records(jobs.contract_validation_report(spark, shop_dir))
    }
    expected_errors = {
        "no_file.yaml": "file_path",
        "unreadable.yaml": "yaml",
        "bad_format.yaml": "data_format",
    }
    assert (
        len(report) == 11
        and {name: errors for name, errors in report.items() if errors}
        == expected_errors
    )


def test_reload_counts_existing_lines_without_rereading_them(spark, tmp_path, lake_dir):
    # These synthetic lines are padded so they are far larger as raw text than in any table.
    old_prefix = f"{SALES.prefix}old/"
    padded_line = " " * 500_000
    partition_prefix = f"{SALES.prefix}year=2023/month=01/day=01/"
    lines = [(f"{old_prefix}a.jsonl", 1, padded_line)] * 4 + [
        ("bronze/_100%/b.jsonl", 1, ""),
        ("c.jsonl", 1, "{"),
    ]
    sale = (None, None, None, None, START, None, None, None, START)
    tables = odd_shop.generate_tables() | {
        "bronze_lines": [(*line, START) for line in lines],
        "retail_transactions": [sale, sale, (None,) * 8 + (START,)],
    }
    data_dir = odd_shop.write(tmp_path / "data", tables)
    unchanged_counts = [("bronze/_100%/", 1, 1), ("", 1, 1)]

    report_df = jobs.dataset_reset_reload(spark, data_dir, lake_dir)
    bytes_before = get_bytes_read(spark)
    assert_same_rows(
        report_df, [(old_prefix, 4, 0), (partition_prefix, 0, 2), *unchanged_counts]
    )
    assert get_bytes_read(spark) - bytes_before < len(padded_line)
    assert_same_rows(
        jobs.dataset_reset_reload(spark, data_dir, lake_dir),
        [(partition_prefix, 2, 2), *unchanged_counts],
    )


def test_bulk_load_reports_rejected_files_and_overwrites_table(
    spark, tmp_path, lake_dir
):
    # Synthetic point-of-sale records, both valid and malformed.
    valid_line = "1,A,,2,2023-01-01 08:09:00,1.85,,Norvalia"
    files = {
        "a.csv": [valid_line, valid_line],
        "b.csv": [valid_line, valid_line.replace("1.85", "£1.85"), ""],
        "c.csv": ['1,"cut'],
    }
    lines = [
        (name, n, line)
        for name, body in files.items()
        for n, line in enumerate(["Any,Header", *body], start=1)
    ]
    data_dir = odd_shop.write(tmp_path / "data", {"export_lines": lines})
    lake = Lake(spark, lake_dir)

    assert [
        jobs.csv_bulk_load(spark, data_dir, lake_dir).count() for _ in range(2)
    ] == [2, 2]
    rejected_df = lake.read("quarantine/refused_exports").drop("line")
    assert_same_rows(
        rejected_df, [("b.csv", 3, "bad_unitprice"), ("c.csv", 2, "broken_quoting")]
    )

    assert jobs.csv_repair_and_load(spark, data_dir, lake_dir).count() == 4
    assert rows(lake.read("quarantine/export_lines")) == [
        ("c.csv", 2, "broken_quoting", '1,"cut')
    ]
