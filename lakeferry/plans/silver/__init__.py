"""Typed, deduplicated tables."""

from lakeferry.plans.silver.crm_drop import crm_file_upsert
from lakeferry.plans.silver.crm_history import crm_export_changes, customer_history
from lakeferry.plans.silver.identity import customer_identity_clusters
from lakeferry.plans.silver.reprocess import quarantine_reprocess
from lakeferry.plans.silver.sales_merge import silver_transactions_merge
from lakeferry.plans.silver.typed import silver_customers, silver_transactions

__all__ = [
    "crm_export_changes",
    "crm_file_upsert",
    "customer_history",
    "customer_identity_clusters",
    "quarantine_reprocess",
    "silver_customers",
    "silver_transactions",
    "silver_transactions_merge",
]
