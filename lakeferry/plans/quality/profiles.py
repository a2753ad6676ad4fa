"""Profile source data to help draft its contract and choose keys and validation thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_format,
    expr,
    inline,
    length,
    lit,
    percentile_approx,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from lakeferry.operators.reuse import materialize
from lakeferry.shop import MONEY_TYPE, SALES, line_amount, period_start
from lakeferry.sources.tables import read_table

CANDIDATE_KEYS = ("invoiceno", "stockcode", "customerid", "country")

# A frequent-items sketch of this size has an error below 0.03% of the row count. A 0.45% threshold
# therefore reports every value at or above 0.5% and none below 0.4%; fewer than 250 values can qualify.
HEAVY_HITTER_THRESHOLD = 0.0045
_MAX_TRACKED_VALUES = 10_000
_MAX_HEAVY_HITTERS = 250

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with null and distinct counts, min, max, mode, and string length and padding stats.

    The input is scanned once and aggregated into exact counts per column and value.
    """
    # Use one slot per data type, populated only by columns of that type, to preserve each value's type and ordering.
    types = dict.fromkeys(field.dataType for field in df.schema)
    slots = {f"slot_{index}": dtype for index, dtype in enumerate(types)}

    def to_slot_struct(field: StructField) -> Column:
        value = df[f"`{field.name}`"]
        slot_values = (
            (value if dtype == field.dataType else lit(None).cast(dtype)).alias(s)
            for s, dtype in slots.items()
        )
        return struct(lit(field.name).alias("column_name"), *slot_values)

    def format_slots(values: Column) -> Column:
        return coalesce(
            *(_format_value(values[slot], dtype) for slot, dtype in slots.items())
        )

    counts = (
        df.select(inline(array(*map(to_slot_struct, df.schema))))
        .groupBy("column_name", *slots)
        .count()
    )
    has_value = expr(" OR ".join(f"{slot} IS NOT NULL" for slot in slots))
    value = when(has_value, struct(*slots))
    count = col("count")
    text = next(
        (col(slot) for slot, dtype in slots.items() if dtype == StringType()), lit("")
    )
    is_string = col("column_name").isin(
        [field.name for field in df.schema if field.dataType == StringType()]
    )
    padded_count = F.sum(
        when(text.startswith(" ") | text.endswith(" "), count).otherwise(0)
    )
    return counts.groupBy("column_name").agg(
        F.sum(when(has_value, 0).otherwise(count)).alias("null_count"),
        count_if(has_value).alias("distinct_count"),
        format_slots(F.min(value)).alias("min_value"),
        format_slots(F.max(value)).alias("max_value"),
        format_slots(F.min(when(has_value, struct(-count, *slots)))).alias("top_value"),
        F.max(when(has_value, count).otherwise(0)).alias("top_count"),
        when(is_string, F.max(length(text))).alias("max_length"),
        when(is_string, padded_count).alias("padded_count"),
    )


def _format_value(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return value.try_cast("string")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column in the sales contract."""
    return profile_columns(
        read_table(spark, data_dir, SALES.entity).select(*SALES.columns)
    )


def find_heavy_hitters(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values making up about 0.5% or more of each string column, using fixed-size sketches in a single pass."""
    sketches = (
        struct(
            lit(name).alias("column_name"),
            expr(
                f"approx_top_k({name}, {_MAX_HEAVY_HITTERS}, {_MAX_TRACKED_VALUES}) AS top"
            ),
            F.count(name).alias("non_null_rows"),
        )
        for name in columns
    )
    column_sketches = df.agg(array(*sketches).alias("sketches")).select(
        inline("sketches")
    )
    estimates = column_sketches.selectExpr(
        "column_name", "inline(top) AS (key_value, estimated_rows)", "non_null_rows"
    )
    return estimates.filter(
        f"key_value IS NOT NULL AND estimated_rows >= {HEAVY_HITTER_THRESHOLD} * non_null_rows"
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters in the candidate key columns of the sales table."""
    return find_heavy_hitters(read_table(spark, data_dir, SALES.entity), CANDIDATE_KEYS)


def estimate_line_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of sales line value per country and month. Each estimate is an observed value."""
    period = struct("country", period_start("month").alias("month_start"))
    valid_sales = sales.filter(
        "invoicedate IS NOT NULL AND quantity > 0 AND unitprice > 0"
    )
    lines = valid_sales.select(
        period.alias("period"), "quantity", line_amount().alias("value")
    )
    estimates = materialize(
        lines.groupBy("period").agg(
            F.count("*").alias("line_count"),
            percentile_approx(
                "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("estimates"),
            F.max("value").cast(MONEY_TYPE).alias("max_value"),
        )
    )
    # The sketch stores doubles, which have 15 significant digits. Prices have ten, so only quantities of six
    # or more digits can lose precision and need an exact lookup; Parquet statistics let the scan skip the rest.
    high_quantity_lines = lines.filter("quantity >= 100000").join(estimates, "period")
    exact_values = high_quantity_lines.groupBy("period").agg(
        *(
            expr(
                f"max(value) FILTER (WHERE double(value) = double(estimates[{index}])) AS {name}"
            )
            for index, name in enumerate(_QUANTILES)
        )
    )
    quantiles = (
        f"CAST(coalesce({name}, estimates[{n}]) AS {MONEY_TYPE}) AS {name}"
        for n, name in enumerate(_QUANTILES)
    )
    return estimates.join(exact_values, "period", "left").selectExpr(
        "period.*", "line_count", *quantiles, "max_value"
    )


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of line value per country and month, to set validation thresholds."""
    return estimate_line_value_quantiles(read_table(spark, data_dir, SALES.entity))
