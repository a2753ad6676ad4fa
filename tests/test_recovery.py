"""Tests for jobs that audit, recover or erase landed data. All messages and customers are synthetic."""

import re
from datetime import datetime
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lakeferry import streaming
from lakeferry.errors import CommitError
from lakeferry.plans import bronze, silver
from lakeferry.plans.bronze.erasure import UNREADABLE_LINES_PATH, erase_customers
from lakeferry.plans.bronze.rewrite import copy_objects
from lakeferry.plans.bronze.traceable import LANDING_AUDIT_PATH, audit_landing
from lakeferry.plans.silver.reprocess import REPAIRABLE_MESSAGES
from lakeferry.shop import CUSTOMERS, SALES, filter_by_topic
from lakeferry.sources.literals import create_local_dataframe
from lakeferry.sources.tables import SCHEMAS, read_table, stream_table
from lakeferry.storage.lake import Lake
from lakeferry.storage.table import Table
from lakeferry.streaming.landing import LandingSink
from lakeferry.streaming.runner import drain
from tests import brute_force, odd_shop, plain
from tests.compare import (
    assert_same_rows,
    get_bytes_read,
    read_data_lines,
    get_query_plan,
    records,
    rows,
    snapshot_files,
)

NOON = datetime(2024, 5, 1, 12)


def message(offset, value, topic=SALES.topic, key=b"key"):
    return (
        topic,
        0,
        offset,
        key,
        value.encode() if isinstance(value, str) else value,
        NOON,
    )


def make_sale_json(invoice, quantity="1", time='"2024-01-31T08:00:00"', price='"2.50"'):
    return f'{{"invoiceno":"{invoice}","stockcode":"A","quantity":{quantity},"invoicedate":{time},"unitprice":{price}}}'


def test_traceable_landing_records_lineage_and_is_idempotent(spark, shop_dir, lake_dir):
    lineage = records(bronze.traceable_topic_landing(spark, shop_dir, lake_dir))
    by_partition = brute_force.group_by(
        sorted(lineage, key=lambda r: r.msg_offset), lambda r: (r.topic, r.partition_id)
    )
    for (topic, partition), messages in brute_force.partitions(shop_dir).items():
        partition_rows = by_partition[topic, partition]
        expected = [
            (
                m.msg_offset,
                m.msg_value.decode() if brute_force.is_one_line(m.msg_value) else None,
            )
            for m in messages
        ]
        assert [(r.msg_offset, r.line) for r in partition_rows] == expected
        assert {r.committed_offset for r in partition_rows} == {
            messages[-1].msg_offset + 1
        }

        objects = list(
            brute_force.group_by(
                (r for r in partition_rows if r.object_path), lambda r: r.object_path
            ).values()
        )
        assert all(
            earlier[-1].msg_offset < later[0].msg_offset
            for earlier, later in pairwise(objects)
        )
        for lines in objects:
            first, last = lines[0], lines[-1]
            time = plain.event_time(last.line) or next(
                m.broker_ts for m in messages if m.msg_offset == last.msg_offset
            )
            stem = f"{plain.format_date_partition(time)}/{time.year:04d}{time:%m%d%H%M%S}-{partition}-{first.msg_offset}"
            assert re.search(
                rf"/{stem}-{last.msg_offset}-[-0-9a-f]{{36}}\.jsonl$", last.object_path
            )
            assert Path(lake_dir, last.object_path).read_bytes().decode() == "".join(
                f"{r.line}\n" for r in lines
            )
            assert [r.line_no for r in lines] == [*range(1, len(lines) + 1)]
            assert len(lines) <= (1000 if topic == SALES.topic else 50)

    audit = records(Lake(spark, lake_dir).read(LANDING_AUDIT_PATH))
    assert {(row.difference, row.overlaps, row.pending) for row in audit} == {(0, 0, 0)}
    before = snapshot_files(f"{lake_dir}/bronze")
    assert bronze.traceable_topic_landing(spark, shop_dir, lake_dir).count() == len(
        lineage
    )
    assert snapshot_files(f"{lake_dir}/bronze") == before


def test_consumer_without_checkpoint_resumes_from_committed_offsets(
    spark, tmp_path, lake_dir
):
    sink = LandingSink(Lake(spark, lake_dir), SALES, None, consecutive=True)
    for count in (3, 5):
        messages = [message(offset, f"line {offset}") for offset in range(count)]
        data_dir = odd_shop.write(tmp_path / str(count), {"topic_messages": messages})
        writer = sink.consumer(stream_table(spark, data_dir, "topic_messages"))
        drain([writer.option("checkpointLocation", f"{data_dir}/checkpoint")])
    assert sorted(read_data_lines(f"{lake_dir}/bronze")) == [
        f"line {n}" for n in range(5)
    ]
    commits_df = sink.commits().select("group_id", "next_offset", "landed")
    assert_same_rows(commits_df, [(sink.group, 3, 3), (sink.group, 5, 2)])


def test_failed_batch_raises_without_committing_and_lands_once_on_retry(
    spark, shop_dir, lake_dir, monkeypatch
):
    def fail_commit(*_):
        raise OSError("disk full")

    sink = LandingSink(Lake(spark, lake_dir), SALES, SALES.event_time)
    writers = [
        sink.writer(
            filter_by_topic(stream_table(spark, shop_dir, "topic_messages"), SALES)
        )
    ]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(sink, "_commit", fail_commit)
        drain(writers)
    assert sink.commits().isEmpty()

    drain(writers)
    expected_count = sum(
        brute_force.is_one_line(m.msg_value)
        for m in brute_force.messages(shop_dir, SALES.topic)
    )
    assert (
        len(read_data_lines(f"{lake_dir}/bronze"))
        == sink.lines_landed()
        == expected_count
    )
    assert rows(sink.objects().groupBy().sum("line_count")) == [(expected_count,)]


def test_audit_reconciles_regular_landing_and_detects_missing_lines(
    spark, shop_dir, lake_dir
):
    streaming.topic_to_bronze_stream(spark, shop_dir, lake_dir)
    messages_df = read_table(spark, shop_dir, "topic_messages")
    sink = LandingSink(Lake(spark, lake_dir), SALES, None)
    audit = records(audit_landing(messages_df, sink))
    assert [
        (row.drained, row.difference, row.overlaps, row.pending) for row in audit
    ] == [(True, 0, 0, 0)] * 3

    truncated_object = sink.objects().first()
    Path(lake_dir, truncated_object.object_path).write_text("")
    assert rows(
        audit_landing(messages_df, sink).filter("NOT drained").select("difference")
    ) == [(truncated_object.line_count,)]


def test_offset_gaps_are_redelivered_exactly_once_after_interruption(
    spark, tmp_path, lake_dir, monkeypatch
):
    def interrupt_redelivery_append(table, df, **metadata):
        if table.path.endswith("redeliveries"):
            raise KeyboardInterrupt
        return original_append(table, df, **metadata)

    object_names = [
        "1-0-0-1-a",
        "1-0-6-8-b",
        "1-0-7-7-c",
        "1-0-10-10-d",
        "1-0-5-2-backwards",
    ]
    payloads = {
        1: "claimed",
        2: make_sale_json("é"),
        3: "not json",
        4: "two\nlines",
        6: "claimed",
        11: "beyond",
    }
    tables = {
        "bronze_lines": [
            (f"{SALES.prefix}year=2024/{name}.jsonl", 1, "old", NOON)
            for name in object_names
        ],
        "topic_messages": [message(*entry) for entry in payloads.items()],
    }
    data_dir = odd_shop.write(tmp_path / "data", tables)
    original_append = Table.append
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "append", interrupt_redelivery_append)
        bronze.topic_gap_redelivery(spark, data_dir, lake_dir)

    expected = [
        (SALES.topic, 0, 2, 5, 2, len(make_sale_json("é").encode()) + 10, 1, 1),
        (SALES.topic, 0, 9, 9, 0, 0, 0, 1),
    ]
    assert_same_rows(bronze.topic_gap_redelivery(spark, data_dir, lake_dir), expected)
    assert read_data_lines(f"{lake_dir}/{SALES.prefix}year=2024/month=01") == [
        make_sale_json("é")
    ]
    assert read_data_lines(f"{lake_dir}/{SALES.prefix}year=2024/month=05") == [
        "not json"
    ]
    before = snapshot_files(lake_dir)
    assert_same_rows(bronze.topic_gap_redelivery(spark, data_dir, lake_dir), expected)
    assert snapshot_files(lake_dir) == before


def test_quarantine_reprocess_merges_by_offset_and_is_idempotent(
    spark, tmp_path, lake_dir
):
    payloads = [
        make_sale_json("replaced"),
        make_sale_json("replaced", quantity='"-3"'),
        make_sale_json("kept", price='"£9"'),
        make_sale_json("kept"),
        make_sale_json("inserted", time='"1/31/2024 12:09 AM"', price='"£1.5"').encode(
            "latin-1"
        ),
        make_sale_json("hopeless", quantity='"two"'),
        None,
    ]
    data_dir = odd_shop.write(
        tmp_path / "data",
        {"topic_messages": [message(*entry) for entry in enumerate(payloads)]},
    )
    result_df = silver.quarantine_reprocess(spark, data_dir, lake_dir)
    assert_same_rows(
        result_df.selectExpr(
            "invoiceno = outcome",
            "quantity",
            "hour(invoicedate)",
            "unitprice",
            "msg_offset",
        ),
        [
            (True, -3, 8, Decimal("2.5"), 1),
            (True, 1, 8, Decimal("2.5"), 3),
            (True, 1, 0, Decimal("1.5"), 4),
        ],
    )
    unresolved_df = (
        Lake(spark, lake_dir).read(REPAIRABLE_MESSAGES).filter("NOT resolved")
    )
    assert_same_rows(
        unresolved_df.select("msg_value", "reason"),
        [(payloads[5].encode(), "bad_type"), (None, "no_value")],
    )
    before = snapshot_files(lake_dir)
    assert_same_rows(
        silver.quarantine_reprocess(spark, data_dir, lake_dir), rows(result_df)
    )
    assert snapshot_files(lake_dir) == before


def test_erasure_edits_only_customer_id_field_and_preserves_landing_order(
    spark, tmp_path, lake_dir
):
    target_line = '{"n": 1.10, "customerid": " 7.0", "note": {"customerid": 7, "text": "a, \\"b"}}'
    objects = {
        f"{SALES.prefix}a.jsonl": [
            target_line,
            '{"customerid": 8}',
            '{"customerid": 7',
        ],
        f"{CUSTOMERS.prefix}b.jsonl": ['{"customer_id": 7}', '{"customer_id": "8"}'],
        f"{CUSTOMERS.prefix}c.jsonl": ['{"customer_id": "7"}'],
        "other/d.jsonl": ['{"customer_id": "7"}'],
    }
    changes = [(b'"7"', "{}"), (b"7", None), (b'"8"', None), (b'"8 "', "{}")]
    tables = {
        "bronze_lines": [
            (path, *line, NOON)
            for path, lines in objects.items()
            for line in enumerate(lines, start=1)
        ],
        "topic_messages": [
            message(offset, value, CUSTOMERS.topic, b'{"customer_id": %s}' % key)
            for offset, (key, value) in enumerate(changes)
        ],
    }
    data_dir = odd_shop.write(tmp_path / "data", tables)
    paths = list(objects)
    expected_counts = [(0, 1, 3, 1), (1, 0, 1, 0), (1, 0, 0, 0), (0, 0, 1, 0)]
    assert_same_rows(
        bronze.customer_erasure(spark, data_dir, lake_dir),
        [(p, *counts) for p, counts in zip(paths, expected_counts)],
    )

    lake = Lake(spark, lake_dir)
    redacted_line = (
        '{"n":1.10,"customerid":null,"note":{"customerid":7,"text":"a, \\"b"}}'
    )
    assert read_data_lines(lake.bronze.location(SALES.prefix)) == [
        redacted_line,
        *objects[paths[0]][1:],
    ]
    assert rows(
        lake.bronze.numbered_lines(CUSTOMERS.prefix).select("line_no", "origin.*")
    ) == [(1, NOON, paths[1], 2)]
    assert rows(lake.read(UNREADABLE_LINES_PATH)) == [(paths[0], 3)]
    before = snapshot_files(f"{lake_dir}/rewrites")
    assert (
        bronze.customer_erasure(spark, data_dir, lake_dir)
        .filter("removed + detached > 0")
        .isEmpty()
    )
    assert snapshot_files(f"{lake_dir}/rewrites") == before


def create_lake(spark, lake_dir, objects):
    lines = [
        (path, *line, NOON)
        for path, numbered_lines in objects.items()
        for line in numbered_lines
    ]
    lake = Lake(spark, lake_dir)
    copy_objects(create_local_dataframe(spark, lines, SCHEMAS["bronze_lines"]), lake)
    return lake


def run_customer_erasure(lake, *customer_ids):
    return rows(
        erase_customers(
            lake,
            create_local_dataframe(
                lake.spark,
                [(customer_id,) for customer_id in customer_ids],
                "customer string",
            ),
        )
    )


def test_erasure_scans_lake_once_each_to_search_edit_and_verify(spark, lake_dir):
    # Pad the lines so the raw text is far larger than any intermediate table.
    lines = [
        f'{{"customerid":{customer},"note":"{" " * 5000}"}}' for customer in range(10)
    ]
    objects = {
        f"{SALES.prefix}{k}.jsonl": enumerate([line] * 100, start=1)
        for k, line in enumerate(lines)
    }
    lake = create_lake(spark, lake_dir, objects)
    total_bytes = 100 * sum(map(len, lines))
    for expected_scans, detached_count in ((3, 100), (2, 0)):
        bytes_before = get_bytes_read(spark)
        assert (
            f"{SALES.prefix}7.jsonl",
            0,
            detached_count,
            100,
            0,
        ) in run_customer_erasure(lake, "7")
        assert (
            round((get_bytes_read(spark) - bytes_before) / total_bytes)
            == expected_scans
        )


@pytest.mark.parametrize(
    "splits",
    [{"maxPartitionBytes": "300"}, {"openCostInBytes": "300", "minPartitionNum": "50"}],
)
def test_erasure_preserves_order_of_malformed_and_duplicate_lines_across_splits(
    spark, lake_dir, spark_settings, splits
):
    sales_path = f"{SALES.prefix}a.jsonl"
    crm_path = f"{CUSTOMERS.prefix}b.jsonl"
    other_path = "other/c.jsonl"
    lines = [
        '{"customerid":7}',
        '{"customerid":null}',
        "",
        "{}",
        '{"customerid":" "}',
        "[7]",
        '{"customerid":8}',
    ] * 12
    objects = {
        sales_path: enumerate(lines, start=1),
        crm_path: [(1, '{"customer_id":7}'), (2, "null")] * 2,
        other_path: [(1, "")],
    }
    lake = create_lake(spark, lake_dir, objects)
    spark_settings({f"spark.sql.files.{name}": value for name, value in splits.items()})
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    assert_same_rows(
        run_customer_erasure(lake, "7", "7", None),
        [(sales_path, 0, 12, 84, 24), (crm_path, 2, 0, 2, 2), (other_path, 0, 0, 1, 1)],
    )
    assert read_data_lines(lake.bronze.location(SALES.prefix)) == [
        line.replace(":7", ":null") for line in lines
    ]
    unreadable = [
        (sales_path, line_no)
        for line_no, line in enumerate(lines, start=1)
        if line in ("", "[7]")
    ]
    assert_same_rows(
        lake.read(UNREADABLE_LINES_PATH),
        [*unreadable, (crm_path, 1), (crm_path, 2), (other_path, 1)],
    )


def test_erasure_fails_if_customer_reference_remains(spark, lake_dir, monkeypatch):
    lake = create_lake(
        spark, lake_dir, {f"{SALES.prefix}a.jsonl": [(1, '{"customerid": 7}')]}
    )
    monkeypatch.setattr(lake.bronze, "replace_objects", lambda *_: None)
    with pytest.raises(CommitError, match="still name"):
        run_customer_erasure(lake, "7")


def test_line_origins_are_not_broadcast(spark, shop_dir, lake_dir):
    lake = Lake(spark, lake_dir)
    copy_objects(read_table(spark, shop_dir, "bronze_lines"), lake)
    assert "Broadcast" not in get_query_plan(lake.bronze.numbered_lines())
