"""Inspection, monitoring and compaction of topics."""

from lakeferry.plans.topics.inspection import binary_payload_text, topic_peek
from lakeferry.plans.topics.log import flush_manifest, topic_latest_per_key
from lakeferry.plans.topics.monitoring import (
    consumer_lag,
    ingestion_latency,
    message_key_audit,
    topic_partition_profile,
)

__all__ = [
    "binary_payload_text",
    "consumer_lag",
    "flush_manifest",
    "ingestion_latency",
    "message_key_audit",
    "topic_latest_per_key",
    "topic_partition_profile",
    "topic_peek",
]
