"""As-of (point-in-time) join: match each row to the latest version at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, to_date

from lakeferry.operators.reuse import materialize
from lakeferry.operators.running import with_preceding_max


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_column: str,
    version_time_column: str,
) -> DataFrame:
    """Join each row to the latest version with the same keys and `version_time_column` <= `time_column`.

    Ties on the version timestamp go to the greatest version by the remaining columns. Unmatched rows,
    including those with a null key or timestamp, get nulls. To avoid a range join, both sides are
    deduplicated by key and timestamp and unioned into one timeline, which is scanned in daily blocks.
    """
    lookups = materialize(df.select(*keys, time_column).dropna().distinct())
    value_columns = [
        name for name in versions.columns if name not in (*keys, version_time_column)
    ]
    candidate_versions = (
        versions.dropna(subset=[version_time_column])
        .join(materialize(lookups.select(*keys).distinct()), list(keys), "left_semi")
        .groupBy(*keys, col(version_time_column).alias(time_column))
        .agg(F.max(struct(version_time_column, *value_columns)).alias("_version"))
    )
    timeline = lookups.unionByName(
        candidate_versions, allowMissingColumns=True
    ).withColumn("_asked", isnull("_version"))
    forward_filled = with_preceding_max(
        timeline,
        {"_version": col("_version")},
        keys,
        to_date(time_column),
        [time_column, "_asked"],
    )
    matches = materialize(
        forward_filled.filter("_asked").select(*keys, time_column, "_version.*")
    )
    return df.join(matches, [*keys, time_column], "left")
