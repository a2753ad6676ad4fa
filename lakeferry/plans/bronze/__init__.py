"""Maintenance and audit jobs for the bronze layer."""

from lakeferry.plans.bronze.audits import (
    bronze_offset_gaps,
    produced_landed_counts,
    source_bronze_reconciliation,
)
from lakeferry.plans.bronze.erasure import customer_erasure
from lakeferry.plans.bronze.redelivery import topic_gap_redelivery
from lakeferry.plans.bronze.rewrite import (
    bronze_compaction,
    bronze_refile_by_event_date,
)
from lakeferry.plans.bronze.traceable import traceable_topic_landing

__all__ = [
    "bronze_compaction",
    "bronze_offset_gaps",
    "bronze_refile_by_event_date",
    "customer_erasure",
    "produced_landed_counts",
    "source_bronze_reconciliation",
    "topic_gap_redelivery",
    "traceable_topic_landing",
]
