"""Tests that streaming jobs produce the same tables regardless of batch boundaries or batch replays."""

import shutil
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry import streaming
from lakeferry.errors import SourceError
from lakeferry.jobs import JOBS, get_reference_sql
from lakeferry.operators.reuse import materialize
from lakeferry.shop import CUSTOMERS, SALES
from lakeferry.sources.tables import stream_table
from lakeferry.storage.lake import Lake
from lakeferry.streaming.customers import QUARANTINED_CUSTOMER_MESSAGES
from lakeferry.streaming.deduplication import CLEAN_MESSAGES
from lakeferry.streaming.evolution import get_wide_table
from lakeferry.streaming.flushing import Buffer
from lakeferry.streaming.landing import LandingSink
from lakeferry.streaming.replay import Parts, advance_offsets
from tests import brute_force, odd_shop, plain
from tests.compare import (
    assert_same_rows,
    list_data_files,
    read_data_lines,
    records,
    rows,
    count_rows_in_new_files,
    run_sql,
    snapshot_files,
)

STREAMED_TABLE_FILES = (
    "topic_messages.parquet",
    "retail_transactions.parquet",
    "crm_files.parquet",
)


def write_unordered_stream_files(shop_dir, output_dir, half_index, num_files):
    """Write half of each streamed odd_shop table, interleaving rows so there is no ordering across files."""
    for path in Path(shop_dir).iterdir():
        table = pq.read_table(path)
        if path.name in STREAMED_TABLE_FILES:
            # Topic logs are append-only, so split them by offset. The other tables stay shuffled.
            table = (
                table.sort_by("msg_offset")
                if "msg_offset" in table.column_names
                else table
            )
            table = table[len(table) // 2 :] if half_index else table[: len(table) // 2]
        elif half_index:
            continue
        (output_dir / path.name).mkdir(parents=True, exist_ok=True)
        for part in range(num_files):
            pq.write_table(
                table[part::num_files],
                output_dir / path.name / f"part-{half_index}-{part}.parquet",
            )
    return str(output_dir)


def delete_last_checkpoint_commits(lake_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(lake_dir, "_checkpoints").rglob("commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def get_expected_rows(job_name, data_dir):
    reference_sql = get_reference_sql(JOBS[job_name])
    return (
        rows(run_sql(data_dir, reference_sql))
        if reference_sql
        else brute_force.EXPECTED[job_name](data_dir)
    )


@pytest.fixture(scope="module")
def disturbed_runs(spark, shop_dir, tmp_path_factory, side_by_side):
    root = tmp_path_factory.mktemp("disturbed")

    def run_with_replay(name, files):
        data_dir = root / f"{name}-{files}-data"
        lake_dir = str(root / f"{name}-{files}-lake")
        first_run = rows(
            JOBS[name](
                spark,
                write_unordered_stream_files(shop_dir, data_dir, 0, files),
                lake_dir,
            )
        )
        delete_last_checkpoint_commits(lake_dir)
        return (
            first_run,
            rows(
                JOBS[name](
                    spark,
                    write_unordered_stream_files(shop_dir, data_dir, 1, 1),
                    lake_dir,
                )
            ),
            lake_dir,
        )

    return side_by_side("disturbed_runs", run_with_replay)


@pytest.mark.parametrize("files", [1, 3])
@pytest.mark.parametrize(
    "name", sorted(set(streaming.__all__) - {"topic_resume_from_commits"})
)
def test_restart_with_replayed_batch_and_new_file_matches_full_recompute(
    request, disturbed_runs, shop_dir, name, files
):
    _, second_run, _ = disturbed_runs[request.node.name].result()
    assert_same_rows(second_run, get_expected_rows(name, shop_dir))


@pytest.mark.parametrize(("name", "files"), [("topic_resume_from_commits", 3)])
def test_resuming_twice_with_replayed_batch_matches_single_run_totals(
    request, disturbed_runs, shop_dir, name, files
):
    first_run, second_run, lake_dir = disturbed_runs[request.node.name].result()
    runs_by_partition = brute_force.group_by(
        first_run + second_run, lambda row: row[:2]
    ).values()
    totals = [
        (
            *runs[0][:3],
            sum(row[3] for row in runs),
            sum(row[4] for row in runs),
            runs[-1][5],
        )
        for runs in runs_by_partition
    ]
    assert_same_rows(totals, get_expected_rows(name, shop_dir))
    assert len(read_data_lines(f"{lake_dir}/bronze")) == sum(row[4] for row in totals)


def test_single_file_is_split_into_batches_across_restart(spark, shop_dir, lake_dir):
    splitter, batch_counts = Parts(3), []
    stream_df = stream_table(spark, shop_dir, "topic_messages")
    splitter.replay(
        [
            splitter.writer(
                stream_df,
                lake_dir,
                lambda batch_df, batch_id: batch_counts.append(
                    (batch_id, batch_df.count())
                ),
            )
        ]
    )
    assert [batch_id for batch_id, _ in batch_counts] == [0, 0, 1, 2] and batch_counts[
        0
    ] == batch_counts[1]
    assert all(count for _, count in batch_counts) and sum(
        dict(batch_counts).values()
    ) == len(brute_force.messages(shop_dir))


def test_advance_offsets_rejects_non_increasing_offsets(spark):
    batch_df = spark.sql(
        "SELECT 't' AS topic, 0L AS partition_id, explode(array(5L, 9L)) AS msg_offset"
    )
    assert advance_offsets([["t", 0, 4], ["t", 1, 7]], batch_df) == [
        ["t", 0, 9],
        ["t", 1, 7],
    ]
    with pytest.raises(SourceError, match="offset 5"):
        advance_offsets([["t", 0, 5]], batch_df)


@pytest.mark.parametrize(
    "name",
    ["stream_customer_upsert", "stream_activity_periods", "stream_quality_monitor"],
)
def test_single_new_message_has_bounded_write_amplification(
    spark, shop_dir, tmp_path, lake_dir, name
):
    data_dir = write_unordered_stream_files(shop_dir, tmp_path / "data", 0, 1)
    JOBS[name](spark, data_dir, lake_dir)
    before = snapshot_files(lake_dir)
    late_message = (
        CUSTOMERS.topic,
        0,
        2**40,
        b'{"customer_id": "1"}',
        b"{}",
        datetime(2024, 10, 1),
    )
    late_data_dir = odd_shop.write(
        tmp_path / "late", {"topic_messages": [late_message]}
    )
    shutil.copy(
        f"{late_data_dir}/topic_messages.parquet",
        f"{data_dir}/topic_messages.parquet/late.parquet",
    )
    JOBS[name](spark, data_dir, lake_dir)
    assert 1 <= count_rows_in_new_files(lake_dir, before) <= 4


def test_schema_evolution_adds_columns_by_path_and_type_with_nulls_for_existing_rows(
    spark, tmp_path, lake_dir
):
    nested_json = '{"a":' * 9 + "true" + "}" * 9
    payloads = [
        '{"age": "7"}',
        "[]",
        '{"x": 1, "X": "1", "a/b~": {"": [[], 2], "none": {}}}',
        '{"x": 1.0}',
        nested_json,
    ]
    messages = [
        (CUSTOMERS.topic, 0, n * n, None, payload.encode(), datetime(2024, 1, 1))
        for n, payload in enumerate(payloads)
    ]
    data_dir = odd_shop.write(tmp_path / "data", {"topic_messages": messages})
    result_df = streaming.stream_schema_evolution(spark, data_dir, lake_dir)
    assert_same_rows(result_df, brute_force.stream_schema_evolution(data_dir))

    lake = Lake(spark, lake_dir)
    first_row = get_wide_table(lake, CUSTOMERS).read().filter("msg_offset = 0").first()
    assert first_row.age == 7 and first_row[10:] == (None,) * 5
    changes_df = lake.read(f"audit/{CUSTOMERS.entity}_schema_changes").select(
        "member_path", "column_type", "batch_no"
    )
    added_columns = [("/x", "bigint", 0), ("/X", "string", 0), ("/a~1b~0/", "array", 0)]
    added_columns += [("/x", "double", 1), ("/a" * 9, "boolean", 1)]
    assert_same_rows(changes_df, added_columns)
    assert rows(lake.read(f"quarantine/{CUSTOMERS.entity}_non_objects")) == [
        messages[1]
    ]


def test_every_message_is_landed_unchanged_or_quarantined(spark, shop_dir, lake_dir):
    streaming.topic_to_bronze_stream(spark, shop_dir, lake_dir, flush_count=5)
    payloads = [m.msg_value for m in brute_force.messages(shop_dir, SALES.topic)]
    sales_dir = f"{lake_dir}/{SALES.prefix}"
    assert sorted(read_data_lines(sales_dir)) == sorted(
        p.decode() for p in payloads if brute_force.is_one_line(p)
    )
    assert (
        max(path.read_bytes().count(b"\n") for path in list_data_files(sales_dir)) == 5
    )
    quarantined_df = LandingSink(Lake(spark, lake_dir), SALES, None).set_aside()
    assert_same_rows(
        quarantined_df.select("msg_value"),
        [(p,) for p in payloads if not brute_force.is_one_line(p)],
    )


def test_resume_from_commits_reports_landed_count_and_is_idempotent(
    spark, shop_dir, lake_dir
):
    first_run = records(streaming.topic_resume_from_commits(spark, shop_dir, lake_dir))
    second_run_df = streaming.topic_resume_from_commits(spark, shop_dir, lake_dir)
    assert_same_rows(
        second_run_df,
        [
            (p.topic, p.partition_id, p.new_offset, 0, 0, p.new_offset)
            for p in first_run
        ],
    )
    assert len(read_data_lines(f"{lake_dir}/bronze")) == sum(
        partition.landed for partition in first_run
    )


def test_deduplicated_messages_are_stored_unchanged(spark, shop_dir, lake_dir):
    retained_ids = {
        row[:3]
        for row in rows(streaming.stream_drop_replays(spark, shop_dir, lake_dir))
    }
    messages = [tuple(vars(m).values()) for m in brute_force.messages(shop_dir)]
    assert len(retained_ids) < len(messages)
    assert_same_rows(
        Lake(spark, lake_dir).read(CLEAN_MESSAGES),
        [message for message in messages if message[:3] in retained_ids],
    )


def test_file_arrivals_land_records_exactly_once(spark, shop_dir, lake_dir):
    for _ in range(2):
        ingested_files = records(
            streaming.stream_file_arrivals(spark, shop_dir, lake_dir)
        )
    lines = read_data_lines(f"{lake_dir}/{CUSTOMERS.prefix}")
    assert len(lines) == sum(file.records for file in ingested_files)
    assert all(plain.parse_record(line) is not None for line in lines)


def test_invalid_customer_messages_are_quarantined(spark, shop_dir, lake_dir):
    def is_valid(m):
        has_id = (
            plain.string((plain.parse_record(m.msg_key) or {}).get("customer_id"))
            is not None
        )
        return has_id and (
            m.msg_value is None or plain.parse_record(m.msg_value) is not None
        )

    streaming.stream_customer_upsert(spark, shop_dir, lake_dir)
    invalid_messages = [
        vars(m).values()
        for m in brute_force.messages(shop_dir, CUSTOMERS.topic)
        if not is_valid(m)
    ]
    assert_same_rows(
        Lake(spark, lake_dir).read(QUARANTINED_CUSTOMER_MESSAGES).drop("reason"),
        invalid_messages,
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(-4, 12), min_size=1, max_size=40),
    st.integers(1, 5),
    st.sets(st.integers(0, 40)),
)
def test_flush_buffer_matches_per_message_simulation(
    time_deltas, flush_count, split_points
):
    timestamps = np.cumsum(time_deltas)
    offsets = np.arange(len(time_deltas)) * 2
    buffer = Buffer(0, 0, 0, arrival=time_deltas[0], deadline=time_deltas[0] + 5)
    batches = []
    for start, end in pairwise(sorted({0, 40, *split_points})):
        batches += buffer.feed(
            offsets[start:end], timestamps[start:end], flush_count, interval=5
        )
    if buffer.messages:
        batches.append(
            (buffer.min_offset, buffer.max_offset, buffer.messages, None, "end")
        )
    assert batches == list(
        brute_force.simulate_flushes(zip(offsets, timestamps), flush_count, 5)
    )


def test_landing_scales_task_count_with_batch_size_and_writes_same_objects(
    spark, tmp_path, monkeypatch
):
    messages_df = spark.range(4000).selectExpr(
        "'t' AS topic",
        "id % 200 AS partition_id",
        "id div 200 AS msg_offset",
        "binary(lpad(string(id), 10, '1')) AS msg_value",
        "TIMESTAMP_NTZ'2024-05-01' AS broker_ts",
    )
    batch_df = materialize(messages_df)
    default_sink, small_task_sink = (
        LandingSink(Lake(spark, str(tmp_path / name)), CUSTOMERS, None)
        for name in ("few", "many")
    )
    default_sink.land(batch_df, 0)
    monkeypatch.setattr("lakeferry.streaming.landing.TASK_BYTES", 2000)
    small_task_sink.land(batch_df, 0)
    assert (
        len(default_sink.objects().inputFiles()) <= 8
        and len(small_task_sink.objects().inputFiles()) == 20
    )
    assert_same_rows(small_task_sink.objects(), rows(default_sink.objects()))
