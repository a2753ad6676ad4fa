"""Dimensions, facts and aggregates for dashboards."""

from lakeferry.plans.gold.daily import (
    gold_daily_sales,
    gold_incremental_refresh,
    topic_to_gold,
)
from lakeferry.plans.gold.dimensions import (
    customers_dim,
    product_price_history,
    products_dim,
)
from lakeferry.plans.gold.facts import invoice_totals, sales_fact_as_of

__all__ = [
    "customers_dim",
    "gold_daily_sales",
    "gold_incremental_refresh",
    "invoice_totals",
    "product_price_history",
    "products_dim",
    "sales_fact_as_of",
    "topic_to_gold",
]
