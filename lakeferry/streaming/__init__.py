"""Structured Streaming jobs.

Each module provides functions that build stream writers for use with a live source, and a job
that replays a stored table through those writers, reading it in place.
"""

from lakeferry.streaming.activity import stream_activity_periods
from lakeferry.streaming.customers import (
    stream_customer_upsert,
    stream_file_arrivals,
    stream_sales_enrichment,
)
from lakeferry.streaming.deduplication import stream_drop_replays
from lakeferry.streaming.evolution import stream_schema_evolution
from lakeferry.streaming.flushing import stream_flush_by_count_or_time
from lakeferry.streaming.landing import (
    topic_resume_from_commits,
    topic_to_bronze_stream,
)
from lakeferry.streaming.live_counts import stream_hourly_sales, stream_quality_monitor
from lakeferry.streaming.returns import stream_return_check

__all__ = [
    "stream_activity_periods",
    "stream_customer_upsert",
    "stream_drop_replays",
    "stream_file_arrivals",
    "stream_flush_by_count_or_time",
    "stream_hourly_sales",
    "stream_quality_monitor",
    "stream_return_check",
    "stream_sales_enrichment",
    "stream_schema_evolution",
    "topic_resume_from_commits",
    "topic_to_bronze_stream",
]
