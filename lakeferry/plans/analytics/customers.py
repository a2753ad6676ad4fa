"""Customer analytics: RFM scores, cohort retention, demographics and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, isnull, lit, when

from lakeferry.operators.as_of import join_as_of
from lakeferry.operators.quantiles import cumulative_counts, percentiles
from lakeferry.operators.reuse import materialize
from lakeferry.shop import (
    CUSTOMERS,
    MONEY_TYPE,
    SALES,
    line_amount,
    get_current_customers,
    money_sum,
    period_start,
    filter_purchases,
)
from lakeferry.sources.tables import read_table

# The measure behind each score. Recency is negated so that higher is always better.
_SCORED_MEASURES = {
    "r_score": "-recency_days",
    "f_score": "invoices",
    "m_score": "spend",
}


def customer_value(sales: DataFrame) -> DataFrame:
    """Compute recency, distinct invoice count and total spend for each paying customer.

    Recency is the number of days from the customer's last purchase to the latest purchase by any customer.
    """
    paid_purchases = filter_purchases(sales).filter("unitprice > 0")
    customers = materialize(
        paid_purchases.groupBy("customerid").agg(
            expr("date(max(invoicedate)) AS last_day"),
            expr("count(DISTINCT invoiceno) AS invoices"),
            money_sum(line_amount()).alias("spend"),
        )
    )
    recency = datediff(customers.agg(F.max("last_day")).scalar(), "last_day")
    return customers.select(
        "customerid", recency.alias("recency_days"), "invoices", "spend"
    )


def rfm_scores(sales: DataFrame) -> DataFrame:
    """Return `customer_value` with recency, frequency and monetary quintile scores from 1 to 5.

    A score is 1 plus the number of exact quintile boundaries the value strictly exceeds, which avoids a global rank.
    """
    customers = customer_value(sales)
    stack_args = ", ".join(
        f"'{score}', CAST({measure} AS {MONEY_TYPE})"
        for score, measure in _SCORED_MEASURES.items()
    )
    unpivoted = customers.selectExpr(
        f"stack({len(_SCORED_MEASURES)}, {stack_args}) AS (score, value)"
    )
    quintiles = percentiles(
        "value", {f"p{percent}": percent for percent in (20, 40, 60, 80)}
    )
    quintile_rows = (
        cumulative_counts(unpivoted, ["score"], "value")
        .groupBy("score")
        .agg(*quintiles)
        .collect()
    )
    thresholds = {score: bounds for score, *bounds in quintile_rows}
    return customers.withColumns(
        {
            score: sum(
                (
                    (expr(measure) > threshold).cast("int")
                    for threshold in thresholds.get(score, [])
                ),
                lit(1),
            )
            for score, measure in _SCORED_MEASURES.items()
        }
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer on recency, frequency and spend."""
    return rfm_scores(read_table(spark, data_dir, SALES.entity))


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute active customers and retention by first-purchase month and months since."""
    # Deduplicate first, so each window partition holds at most one row per month.
    customer_months = (
        filter_purchases(sales)
        .select("customerid", period_start("month").alias("month"))
        .distinct()
    )
    return (
        customer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customerid"))
        )
        .groupBy(
            "cohort_month",
            expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", expr("active_customers / cohort_size"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for monthly cohorts of first-time buyers."""
    return compute_cohort_retention(read_table(spark, data_dir, SALES.entity))


def demographic_sales(sales: DataFrame, crm: DataFrame) -> DataFrame:
    """Aggregate customers, invoices, lines and revenue by age band and occupation, using the latest CRM records."""
    invoices = (
        sales.filter("quantity IS NOT NULL AND unitprice IS NOT NULL")
        .groupBy("customerid", "invoiceno")
        .agg(count("*").alias("lines"), F.sum(line_amount()).alias("amount"))
    )
    customers = materialize(get_current_customers(crm, ["age", "occupation"]))
    age_band = (
        when(isnull("customerid"), "guest")
        .when(isnull("customer_id"), "not_in_crm")
        .when(
            expr("age BETWEEN 1 AND 120"),
            expr("concat(age - age % 10, '-', age - age % 10 + 9)"),
        )
        .otherwise("unknown")
    )
    return (
        invoices.join(customers, expr("customerid = customer_id"), "left")
        .groupBy(age_band.alias("age_band"), "occupation")
        .agg(
            expr("count(DISTINCT customerid) AS customers"),
            expr("count(DISTINCT invoiceno) AS invoices"),
            expr("sum(lines) AS line_count"),
            money_sum("amount").alias("revenue"),
        )
    )


def sales_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to CRM data and report revenue and customers by age band and occupation."""
    return demographic_sales(
        read_table(spark, data_dir, SALES.entity),
        read_table(spark, data_dir, CUSTOMERS.entity),
    )


def link_returns(sales: DataFrame) -> DataFrame:
    """Join each returned line to the customer's latest purchase of that product as of the return, if any."""
    join_keys = ["customerid", "stockcode"]
    returns = sales.filter("quantity < 0").selectExpr(
        "invoiceno AS return_invoiceno",
        *join_keys,
        "invoicedate AS returned_at",
        "-bigint(quantity) AS returned_units",
    )
    purchases = sales.filter("quantity > 0").selectExpr(
        *join_keys,
        "invoicedate AS sold_at",
        "invoiceno AS sale_invoiceno",
        "bigint(quantity) AS sold_units",
    )
    return join_as_of(
        returns, purchases, join_keys, "returned_at", "sold_at"
    ).selectExpr(
        *returns.columns,
        "sale_invoiceno",
        "sold_at",
        "sold_units",
        "datediff(returned_at, sold_at) AS days_to_return",
    )


def returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its original sale."""
    return link_returns(read_table(spark, data_dir, SALES.entity))
