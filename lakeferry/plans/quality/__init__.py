"""Contract conformance checks, drift detection and data profiling."""

from lakeferry.plans.quality.profiles import (
    approx_heavy_keys,
    approx_line_value_quantiles,
    column_profile,
)
from lakeferry.plans.quality.source_checks import (
    customer_reference_check,
    load_volume_anomalies,
    watermark_missed_rows,
)

__all__ = [
    "approx_heavy_keys",
    "approx_line_value_quantiles",
    "column_profile",
    "customer_reference_check",
    "load_volume_anomalies",
    "watermark_missed_rows",
]
