"""Sales, product and customer analytics."""

from lakeferry.plans.analytics.adhoc import notebook_invoice_sample, sql_sales_rollup
from lakeferry.plans.analytics.baskets import (
    frequent_product_sets,
    product_copurchase_rank,
    product_pairs,
)
from lakeferry.plans.analytics.customers import (
    cohort_retention,
    customer_rfm,
    returns_to_sales,
    sales_by_demographics,
)
from lakeferry.plans.analytics.products import (
    product_abc_classes,
    top_products_by_country,
)
from lakeferry.plans.analytics.trends import (
    approx_distinct_customers,
    monthly_sales_growth,
    rolling_sales,
)

__all__ = [
    "approx_distinct_customers",
    "cohort_retention",
    "customer_rfm",
    "frequent_product_sets",
    "monthly_sales_growth",
    "notebook_invoice_sample",
    "product_abc_classes",
    "product_copurchase_rank",
    "product_pairs",
    "returns_to_sales",
    "rolling_sales",
    "sales_by_demographics",
    "sql_sales_rollup",
    "top_products_by_country",
]
