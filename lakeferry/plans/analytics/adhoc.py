"""Analyst tools: ad hoc SQL over stored tables and samples for notebooks."""

from __future__ import annotations

import re
import threading
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftright, xxhash64

from lakeferry.operators.reuse import materialize
from lakeferry.operators.running import with_row_number
from lakeferry.shop import SALES
from lakeferry.sources.tables import read_table, read_table_as_found
from lakeferry.storage.files import Folder
from lakeferry.storage.lake import Lake

# Temp views are session-scoped, so concurrent queries must not register the same name at once.
_TEMP_VIEW_LOCK = threading.Lock()

SALES_ROLLUP = """
WITH per_customer AS (
    SELECT year(invoicedate) AS sale_year, month(invoicedate) AS sale_month, country, customerid,
           count(*) AS lines, sum(quantity * unitprice) AS amount
    FROM retail_transactions
    WHERE invoicedate IS NOT NULL AND quantity IS NOT NULL AND unitprice IS NOT NULL
    GROUP BY ALL
)
SELECT CASE WHEN grouping(country) = 0 THEN 'country' WHEN grouping(sale_month) = 0 THEN 'month' ELSE 'year' END
           AS level_name,
       sale_year, sale_month, country,
       sum(lines) AS line_count, count(DISTINCT customerid) AS customers, sum(amount) AS revenue
FROM per_customer
GROUP BY GROUPING SETS ((sale_year, sale_month, country), (sale_year, sale_month), (sale_year))
UNION ALL
SELECT 'total', NULL, NULL, NULL, coalesce(sum(lines), 0), count(DISTINCT customerid), sum(amount)
FROM per_customer
"""


def run_adhoc_sql(
    spark: SparkSession,
    query: str,
    data_dir: str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Run an ad hoc SQL query. Tables in `data_dir` are exposed under their own names, lake tables as LAYER_NAME."""
    readers = {}
    if data_dir:
        table_names = (
            file_name.removesuffix(".parquet")
            for file_name in Folder(spark, data_dir).names("*.parquet")
        )
        readers |= {
            name: partial(read_table_as_found, spark, data_dir, name)
            for name in table_names
        }
    if lake_dir:
        lake = Lake(spark, lake_dir)
        readers |= {
            name.replace("/", "_"): partial(lake.read, name)
            for name in lake.table_names()
        }
    query_tokens = set(re.findall(r"\w+", query.lower()))
    with _TEMP_VIEW_LOCK:
        for view_name, read in readers.items():
            if view_name.lower() in query_tokens:
                read().createOrReplaceTempView(view_name)
        return spark.sql(query)


def sql_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and distinct customers by year, month and country, with subtotals and a grand total."""
    return run_adhoc_sql(spark, SALES_ROLLUP, data_dir)


def sample_invoices_by_country(
    sales: DataFrame, one_in: int, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of exactly ceil(n / `one_in`) invoices per country, with each one's sampling `weight`.

    Invoices are selected in order of their hashed invoice number, so the sample is deterministic.
    """
    line_counts = (
        sales.filter("invoiceno IS NOT NULL").groupBy("invoiceno", "country").count()
    )
    stratum = expr("struct(min(country) AS country) AS stratum")
    invoices = materialize(
        line_counts.groupBy("invoiceno").agg(
            stratum, F.sum("count").alias("line_count")
        )
    )
    quotas = (
        invoices.groupBy("stratum")
        .count()
        .withColumn("quota", expr(f"(count - 1) div {one_in} + 1"))
    )
    invoice_hash = xxhash64("invoiceno", lit(seed))
    # The high bits of the hash split even the largest country into a few blocks per task.
    block_bits = (4 * sales.sparkSession.sparkContext.defaultParallelism).bit_length()
    ranked = with_row_number(
        invoices,
        "draw",
        ["stratum"],
        shiftright(invoice_hash, 64 - block_bits),
        [invoice_hash, "invoiceno"],
    )
    sampled = ranked.join(materialize(quotas), "stratum").filter("draw <= quota")
    return sampled.selectExpr(
        "invoiceno", "stratum.country", "line_count", "count / quota AS weight"
    )


def notebook_invoice_sample(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write all lines of a deterministic 5% invoice sample, stratified by country, and return the sampled invoices."""
    sales = read_table(spark, data_dir, SALES.entity)
    lake = Lake(spark, lake_dir)
    sampled = lake.store(
        "gold/sample_invoices", sample_invoices_by_country(sales, one_in=20)
    )
    lake.table("gold/sample_lines").replace(
        sales.join(sampled.select("invoiceno", "weight"), "invoiceno")
    )
    return sampled
