"""Tests for query plan properties that matter at scale: predicate pushdown, shuffle volume and skew handling."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id, to_date
from lakeferry.operators.pagerank import partition_edges
from lakeferry.operators.running import with_row_number, offset_block
from lakeferry.plans import analytics, bronze, topics
from lakeferry.plans.gold.daily import compute_revenue_for_days
from lakeferry.plans.gold.facts import build_sales_facts
from lakeferry.shop import CUSTOMERS, SALES
from lakeferry.sources.tables import read_table
from lakeferry.storage.lake import Lake
from lakeferry.streaming.customers import enrich_with_customers
from lakeferry.streaming.landing import batch_into_objects
from lakeferry.streaming.returns import get_affected_history, aggregate_movements
from lakeferry.streaming.runner import drain
from tests.compare import list_data_files, get_query_plan, rows

NUM_ROWS = 120_000


@pytest.fixture
def as_if_large(spark_settings):
    """Lower Spark's size thresholds so it plans queries on test data as it would at terabyte scale."""
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )


def skewed_sales(spark):
    """Generate sales where a third of the rows belong to one customer on a single day."""
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "string(id) AS invoiceno",
        "'A1' AS stockcode",
        "1 AS quantity",
        "2.5 AS unitprice",
        "if(id % 3 = 0, '70001', string(id)) AS customerid",
        "timestampadd(DAY, int(if(id % 3 = 0, 0, id % 20 + 1)), TIMESTAMP_NTZ'2024-11-01') AS invoicedate",
    )


def get_max_partition_share(df, partition_col):
    counts = [count for _, count in rows(df.groupBy(partition_col).count())]
    return max(counts) / sum(counts)


def test_refresh_pushes_down_date_ranges_with_epoch_outlier(
    spark, shop_dir, spark_settings
):
    spark_settings({"spark.sql.maxMetadataStringLength": "2000"})
    days = [date(1970, 1, 1), date(2024, 12, 1), date(2024, 12, 2)]
    pushed_filters = get_query_plan(
        compute_revenue_for_days(read_table(spark, shop_dir, SALES.entity), days)
    ).partition("PushedFilters")[2]
    assert "LessThanOrEqual(invoicedate,1970-01-01T23" in pushed_filters
    assert "GreaterThanOrEqual(invoicedate,2024-12-01" in pushed_filters
    assert pushed_filters.count("GreaterThanOrEqual") == 2


def test_returns_batch_scans_only_surrounding_date_range(spark, shop_dir, lake_dir):
    history_df = Lake(spark, lake_dir).store(
        "silver/moved", aggregate_movements(read_table(spark, shop_dir, SALES.entity))
    )
    plan = get_query_plan(
        get_affected_history(history_df, history_df.filter("day = '2024-10-01'"))
    )
    assert "GreaterThanOrEqual(day,2024-09-01), LessThanOrEqual(day,2024-10-31)" in plan


@pytest.mark.parametrize("job", [topics.topic_peek, analytics.top_products_by_country])
def test_rankings_apply_partial_limit_before_shuffle(spark, shop_dir, job):
    assert "row_number(), 10, Partial" in get_query_plan(job(spark, shop_dir))


def test_row_numbering_distributes_hot_partition_across_tasks(spark, as_if_large):
    messages_df = spark.range(0, NUM_ROWS * 20, 20).selectExpr(
        "0 AS partition_id", "id AS msg_offset"
    )
    result_df = with_row_number(
        messages_df,
        "position",
        ["partition_id"],
        offset_block("msg_offset"),
        ["msg_offset"],
    )
    correctly_numbered_df = result_df.filter("msg_offset = (position - 1) * 20")
    assert correctly_numbered_df.count() == NUM_ROWS
    assert get_max_partition_share(correctly_numbered_df, spark_partition_id()) < 0.2


def test_hot_customer_triggers_skew_join_when_too_large_to_broadcast(
    spark, shop_dir, as_if_large
):
    facts_df = build_sales_facts(
        skewed_sales(spark), read_table(spark, shop_dir, CUSTOMERS.entity)
    )
    assert facts_df.toArrow().num_rows == NUM_ROWS
    assert "skew=true" in get_query_plan(facts_df)


@pytest.mark.parametrize("buyer", ["70001", None])
def test_fact_join_limits_task_size_with_hot_or_null_key(spark, spark_settings, buyer):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sales_df = (
        skewed_sales(spark)
        .replace({"70001": buyer}, subset="customerid")
        .filter("invoiceno != '70001'")
    )
    crm_df = spark.sql(
        "SELECT '70001' AS customer_id, TIMESTAMP_NTZ'2024-01-01' AS exported_at, 1L AS record_no,"
        " 40 AS age, 'Leeds' AS city, 'Baker' AS occupation"
    )
    facts_df = build_sales_facts(sales_df, crm_df, task_rows=4000)
    assert dict(rows(facts_df.groupBy("age").count())) == (
        {40: 40_000, None: 79_999} if buyer else {None: 119_999}
    )
    assert (
        get_max_partition_share(
            facts_df.withColumn("task", spark_partition_id()), "task"
        )
        < 0.1
    )


def test_stream_enrichment_distributes_hot_customer_across_tasks(
    spark, shop_dir, lake_dir, tmp_path, as_if_large
):
    messages_df = skewed_sales(spark).selectExpr(
        "0L AS partition_id",
        "bigint(invoiceno) AS msg_offset",
        "binary(to_json(struct(*))) AS msg_value",
    )
    messages_df.write.parquet(str(tmp_path / "topic"))
    stream_df = spark.readStream.schema(messages_df.schema).parquet(
        str(tmp_path / "topic")
    )
    lake = Lake(spark, lake_dir)
    drain(
        [
            lake.append_stream(
                "silver/enriched",
                enrich_with_customers(
                    stream_df, read_table(spark, shop_dir, CUSTOMERS.entity)
                ),
            )
        ]
    )
    assert (
        get_max_partition_share(lake.read("silver/enriched"), input_file_name()) < 0.2
    )


def test_skewed_date_partition_is_written_by_multiple_tasks(
    spark, lake_dir, as_if_large
):
    Lake(spark, lake_dir).store(
        "gold/sales",
        skewed_sales(spark).withColumn("day", to_date("invoicedate")),
        "day",
    )
    assert (
        sum(path.parent.name == "day=2024-11-01" for path in list_data_files(lake_dir))
        >= 4
    )


def test_identical_messages_in_same_day_and_partition_are_landed_by_multiple_tasks(
    spark, as_if_large
):
    messages_df = spark.range(NUM_ROWS).selectExpr(
        "'t' AS topic",
        "0L AS partition_id",
        "id AS msg_offset",
        "binary('{}') AS msg_value",
        "localtimestamp() AS broker_ts",
    )
    assert (
        get_max_partition_share(
            batch_into_objects(messages_df, CUSTOMERS, None), spark_partition_id()
        )
        < 0.2
    )


def test_high_degree_node_edges_are_distributed_across_tasks(spark, as_if_large):
    edges_df = spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS node", "id AS target"
    )
    partitioned_df = partition_edges(
        edges_df,
        edges_df.groupBy("node").agg(F.count("*").alias("neighbours")),
        slice_arcs=500,
    )
    assert (
        get_max_partition_share(
            partitioned_df.withColumn("task", spark_partition_id()), "task"
        )
        < 0.1
    )
