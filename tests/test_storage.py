import re
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, size

from lakeferry.contracts import Watermark
from lakeferry.errors import CommitError, LakeError
from lakeferry.plans.bronze.rewrite import (
    bronze_compaction,
    bronze_refile_by_event_date,
    compact,
    refile,
)
from lakeferry.plans.silver.typed import build_silver
from lakeferry.shop import SALES
from lakeferry.sources.literals import create_local_dataframe
from lakeferry.sources.tables import SCHEMAS, read_table
from lakeferry.storage.files import new_work_folder
from lakeferry.storage.journal import Journal
from lakeferry.storage.lake import Lake
from lakeferry.storage.objects import put_objects
from tests.compare import (
    assert_same_rows,
    list_data_files,
    read_data_lines,
    get_query_plan,
    rows,
    count_rows_in_new_files,
    snapshot_files,
    read_stored_rows,
)

TIMESTAMP_WATERMARK = Watermark("at", "timestamp", "2009-12-01 00:00:00")
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def make_daily_df(spark, *values):
    return create_local_dataframe(spark, values, "day date, n int")


def test_work_folders_use_shared_checkpoint_dir(spark):
    assert new_work_folder(spark, "step").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_work_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LakeError, match="spark.checkpoint.dir"):
        new_work_folder(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_journal_rejects_conflicting_commit(spark, lake_dir):
    journal = Journal(spark, lake_dir)
    journal.commit({"by": "first"}, after=0)
    with pytest.raises(CommitError):
        journal.commit({"by": "second"}, after=0)
    assert journal.read() == {"by": "first"}


@pytest.mark.parametrize("partition_by", ["day", None])
def test_merge_writes_only_batch_rows_and_keeps_latest_row_per_key(
    spark, lake_dir, partition_by
):
    table = Lake(spark, lake_dir).table("gold/days", partition_by)
    table.merge(
        make_daily_df(spark, (MONDAY, 1), (TUESDAY, 1), (None, 1)), ["day"], ["n"]
    )
    before = snapshot_files(lake_dir)
    table.merge(
        make_daily_df(spark, (TUESDAY, 2), (TUESDAY, 2), (None, 0)),
        ["day"],
        ["n"],
        loaded="tuesday",
    )
    assert count_rows_in_new_files(lake_dir, before) == 2
    expected = [(MONDAY, 1), (TUESDAY, 2), (None, 1)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.read(version=1), [(MONDAY, 1), (TUESDAY, 1), (None, 1)])
    assert re.search(
        r"(Partition|Pushed)Filters: .*2024-01-02",
        get_query_plan(table.read().filter(col("day") == TUESDAY)),
    )

    Lake(spark, lake_dir).table("gold/days").compact()
    assert_same_rows(table.read(), expected)
    assert "Aggregate" not in get_query_plan(table.read()) and table.notes() == {
        "loaded": "tuesday"
    }
    assert rows(table.replace(make_daily_df(spark)).read()) == []


def test_small_appends_are_compacted_without_rewriting_large_files(
    spark, lake_dir, monkeypatch
):
    monkeypatch.setattr("lakeferry.storage.table.MAX_FOLDERS", 3)
    table = Lake(spark, lake_dir).table("gold/numbers").append(spark.range(100, 50_000))
    before = snapshot_files(lake_dir)
    for number in range(6):
        table.append(spark.range(number, number + 1, numPartitions=1))
    assert table.read().distinct().count() == table.read().count() == 49_906
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 3
    assert count_rows_in_new_files(lake_dir, before) < 20


def test_failed_write_preserves_previous_table_version(spark, lake_dir):
    table = Lake(spark, lake_dir).table("gold/numbers").replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(0, 100, numPartitions=1).filter("assert_true(id < 99) IS NULL")
        )
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


def test_compaction_preserves_lines_per_folder_and_writes_inside_lake(
    spark, shop_dir, lake_dir
):
    first_run_df = bronze_compaction(spark, shop_dir, lake_dir)
    lake = Lake(spark, lake_dir)
    assert_same_rows(
        [
            (path.rpartition("/")[0], line)
            for path, line in rows(lake.bronze.lines().select("object_path", "line"))
        ],
        [
            (row.object_path.rpartition("/")[0], row.line)
            for row in read_stored_rows(shop_dir, "bronze_lines")
        ],
    )
    assert (
        len(
            list(
                Path(lake_dir).glob(
                    f"rewrites/*/{SALES.prefix}year=2024/month=10/day=01/part-*"
                )
            )
        )
        == 1
    )
    second_run_df = compact(lake.bronze.numbered_lines(), lake)
    assert_same_rows(
        second_run_df.drop("objects_before"), rows(first_run_df.drop("objects_before"))
    )


def test_compaction_minimizes_file_count_within_line_limit(spark, lake_dir):
    lines = [
        (f"hot/{n % 37}.jsonl", n, f"line {n % 5}", datetime(2024, 1, 1))
        for n in range(1001)
    ]
    result_df = compact(
        create_local_dataframe(spark, lines, SCHEMAS["bronze_lines"]),
        Lake(spark, lake_dir),
        lines_per_file=100,
    )
    assert rows(result_df) == [("hot/", 37, 11, 1001, 7007)]
    assert (
        sorted(
            path.read_text().count("\n")
            for path in list_data_files(f"{lake_dir}/rewrites")
        )
        == [1] + [100] * 10
    )


def test_rewrite_with_missing_lines_is_not_committed(spark, lake_dir):
    lake = Lake(spark, lake_dir)
    compact(
        create_local_dataframe(
            spark, [("a/1", 1, "old", datetime(2024, 1, 1))], SCHEMAS["bronze_lines"]
        ),
        lake,
    )
    updated_df = lake.bronze.numbered_lines().withColumn("line", lit("new"))
    for lines_df in (updated_df, updated_df.union(updated_df)):
        with pytest.raises(CommitError):
            lake.bronze.rewrite(
                "", lines_df, spark.sql("SELECT 'a/' AS folder, 2 AS line_count")
            )
    assert rows(lake.bronze.lines().select("line")) == [("old",)]


def test_refile_preserves_all_lines_and_is_idempotent(spark, shop_dir, lake_dir):
    bronze_refile_by_event_date(spark, shop_dir, lake_dir)
    sales_lines = [
        row.line
        for row in read_stored_rows(shop_dir, "bronze_lines")
        if row.object_path.startswith(SALES.prefix)
    ]
    assert sorted(read_data_lines(f"{lake_dir}/rewrites")) == sorted(sales_lines)
    lake = Lake(spark, lake_dir)
    assert refile(lake.bronze.numbered_lines(), lake, SALES).filter("moved").isEmpty()


def test_silver_is_unchanged_after_compaction_and_refile(spark, shop_dir, lake_dir):
    lake = Lake(spark, lake_dir)
    expected = rows(
        build_silver(read_table(spark, shop_dir, "bronze_lines"), lake, SALES)
    )
    bronze_compaction(spark, shop_dir, lake_dir)
    assert_same_rows(build_silver(lake.bronze.numbered_lines(), lake, SALES), expected)
    refile(lake.bronze.numbered_lines(), lake, SALES)
    assert_same_rows(build_silver(lake.bronze.numbered_lines(), lake, SALES), expected)


def test_large_file_is_written_in_chunks_preserving_order_and_lineage(
    spark, lake_dir, spark_settings
):
    spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    lines = [("a/1", n, f"line {n}", datetime(2024, 1, 1)) for n in range(1, 5001)]
    lake = Lake(spark, lake_dir)
    compact(create_local_dataframe(spark, lines[::-1], SCHEMAS["bronze_lines"]), lake)
    assert read_data_lines(f"{lake_dir}/rewrites") == [line for _, _, line, _ in lines]
    origins_df = lake.bronze.numbered_lines().select(
        "origin.object_path", "origin.line_no", "line", "origin.landed_at"
    )
    assert_same_rows(origins_df, lines)
    (origins_path,) = Path(lake_dir).glob("rewrites/*/_origins")
    chunk_sizes_df = (
        lake.table(str(origins_path.relative_to(lake_dir)))
        .read()
        .select(size("origins"))
    )
    assert_same_rows(chunk_sizes_df, [(1024,)] * 4 + [(904,)])


def test_object_with_missing_chunk_is_not_published(spark, lake_dir):
    chunk_df = spark.sql(
        "SELECT 'a/1' AS object_path, 4L AS object_bytes, 0L AS lines_before, array('x') AS lines"
    )
    with pytest.raises(PySparkException, match="don't add up"):
        put_objects(chunk_df, lake_dir).count()
    assert list_data_files(lake_dir) == []
