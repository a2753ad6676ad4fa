"""Fact tables at the grain of the sales line and of the invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    pmod,
    sequence,
    to_date,
    xxhash64,
)

from lakeferry.operators.latest import get_latest_records
from lakeferry.operators.reuse import materialize
from lakeferry.shop import (
    BUYER_ATTRIBUTES,
    CUSTOMERS,
    MONEY_TYPE,
    SALES,
    line_amount,
    money_sum,
)
from lakeferry.sources.tables import read_table
from lakeferry.storage.files import ensure_min_partitions
from lakeferry.storage.lake import Lake


def build_sales_facts(
    sales: DataFrame, crm: DataFrame, task_rows: int = 500_000
) -> DataFrame:
    """Enrich each sales line with customer attributes from the latest CRM export at or before the sale.

    A customer has at most one validity interval per export, so the as-of lookup is a single join on
    customer ID and never sorts the sales by time. Skewed keys, including null, are salted so that each
    task joins about `task_rows` rows. A customer's intervals are replicated for each salt value.
    """
    records = crm.filter("customer_id IS NOT NULL").select(
        "customer_id", "exported_at", "record_no", *BUYER_ATTRIBUTES
    )
    intervals = get_latest_records(
        records, ["customer_id", "exported_at"], ["record_no"]
    ).withColumn(
        "until",
        lead("exported_at").over(
            Window.partitionBy("customer_id").orderBy("exported_at")
        ),
    )
    salted_sales, salted_intervals = _salt_join_inputs(
        sales, materialize(intervals.drop("record_no")), task_rows
    )
    as_of_condition = "customerid = customer_id AND invoicedate >= exported_at AND (until IS NULL OR invoicedate < until)"
    return salted_sales.join(
        salted_intervals, expr(f"{as_of_condition} AND slice = for_slice"), "left"
    ).select(
        "invoiceno",
        "stockcode",
        "invoicedate",
        "customerid",
        "quantity",
        line_amount().cast(MONEY_TYPE).alias("amount"),
        col("exported_at").alias("crm_as_of"),
        *BUYER_ATTRIBUTES,
    )


def _salt_join_inputs(
    sales: DataFrame, intervals: DataFrame, task_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Salt the sales (`slice`), replicate the intervals per salt value (`for_slice`) and co-partition both sides."""
    key_counts = materialize(sales.groupBy(col("customerid").alias("buyer")).count())
    num_tasks = (
        (key_counts.agg(F.sum("count")).first()[0] or 0) + intervals.count()
    ) / task_rows
    # Salt buckets can share a task, so each targets a quarter of `task_rows`. This also caps skewed keys at 4 * num_tasks.
    skewed_keys = materialize(
        key_counts.selectExpr(
            "buyer", f"ceil(4 * count / {task_rows}) AS slices"
        ).filter("slices > 1")
    )
    num_salts = coalesce("slices", lit(1))
    salted_sales = sales.join(
        broadcast(skewed_keys), expr("customerid <=> buyer"), "left"
    ).select(
        *sales.columns,
        pmod(xxhash64("invoiceno", "stockcode", "invoicedate"), num_salts).alias(
            "slice"
        ),
    )
    salted_intervals = intervals.join(
        broadcast(skewed_keys), expr("customer_id = buyer"), "left"
    ).select(
        *intervals.columns, explode(sequence(lit(0), num_salts - 1)).alias("for_slice")
    )
    return ensure_min_partitions(
        salted_sales, num_tasks, "customerid", "slice"
    ), ensure_min_partitions(salted_intervals, num_tasks, "customer_id", "for_slice")


def sales_fact_as_of(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the sales fact table, partitioned by invoice date."""
    facts = build_sales_facts(
        read_table(spark, data_dir, SALES.entity),
        read_table(spark, data_dir, CUSTOMERS.entity),
    )
    facts_with_date = facts.withColumn("sale_date", to_date("invoicedate"))
    return (
        Lake(spark, lake_dir)
        .store("gold/sales_facts", facts_with_date, partition_by="sale_date")
        .drop("sale_date")
    )


def build_invoice_headers(sales: DataFrame) -> DataFrame:
    """Return one row per invoice with its timestamp, customer, line and product counts, and total."""
    lines = sales.filter("invoiceno IS NOT NULL")
    # Aggregating strings forces a sort-based aggregate, so take the customer from the far fewer distinct combinations.
    combinations = lines.groupBy("invoiceno", "customerid", "country").agg(
        F.min("invoicedate").alias("first")
    )
    invoice_customers = combinations.groupBy("invoiceno").agg(
        expr("min(first) AS invoiced_at"),
        expr("min(customerid) AS customerid"),
        expr("min(country) AS country"),
    )
    totals = lines.groupBy("invoiceno").agg(
        expr("count(*) AS line_count"),
        expr("count(DISTINCT stockcode) AS products"),
        money_sum(line_amount()).alias("total"),
        expr("count_if(quantity IS NULL OR unitprice IS NULL) AS unpriced_lines"),
        expr("count_if(quantity < 0) > 0 AS is_return"),
    )
    return invoice_customers.join(totals, "invoiceno")


def invoice_totals(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the invoice header table."""
    return Lake(spark, lake_dir).store(
        "gold/invoices",
        build_invoice_headers(read_table(spark, data_dir, SALES.entity)),
    )
