"""Forecast weekly demand per product.

Per-product series are too noisy to estimate seasonality, so it comes from shop-wide totals. A forecast is
the product's recent share of all units, times the shop's recent weekly level, times the seasonal index
of the same week a year ago. Bulk orders skew this mean above the median, which minimizes
absolute error, so it is scaled by the factor that performs best in a backtest on the preceding weeks.
"""

from __future__ import annotations

from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    expr,
    floor,
    lit,
    posexplode,
    to_date,
)

from lakeferry.operators.reuse import materialize
from lakeferry.shop import SALES
from lakeferry.sources.tables import read_table

FIRST_WEEK = date(2024, 12, 2)

_HALF_LIFE_WEEKS = 8
_LEVEL_WEEKS = 4
_YEAR_IN_WEEKS = 52

# Candidate scale factors for the backtest, as percentages.
_PERCENTS = range(5, 151, 5)


def forecast_weekly_totals(
    totals: dict[int, int], horizon: int, max_seasonality: float
) -> list[float]:
    """Forecast shop-wide units for weeks 0, 1, ... from the totals for weeks -1, -2, ..."""

    def get_trailing_mean(week: int) -> float:
        return fmean(
            totals.get(past_week, 0) for past_week in range(week - _LEVEL_WEEKS, week)
        )

    def get_seasonal_index(week: int) -> float:
        baseline = get_trailing_mean(-_YEAR_IN_WEEKS)
        return (
            min(
                max(
                    totals.get(week - _YEAR_IN_WEEKS, 0) / baseline, 1 / max_seasonality
                ),
                max_seasonality,
            )
            if baseline
            else 1.0
        )

    return [get_trailing_mean(0) * get_seasonal_index(week) for week in range(horizon)]


def compute_mean_forecasts(
    weekly_sales: DataFrame, horizon: int, max_seasonality: float
) -> DataFrame:
    """Return `expected` and actual `units` per forecast `week` for each product sold before week 0."""
    history = weekly_sales.filter("week < 0")
    # Safe to collect: the shop-wide series has only one row per week.
    totals = dict(history.groupBy("week").sum("units").collect())
    decayed_total = (
        sum(
            units * 0.5 ** (-past_week / _HALF_LIFE_WEEKS)
            for past_week, units in sorted(totals.items())
        )
        or 1.0
    )
    factors = [
        total / decayed_total
        for total in forecast_weekly_totals(totals, horizon, max_seasonality)
    ]

    # Sum as decimals so the result doesn't depend on row order.
    decayed_units = expr(
        f"double(sum(CAST(units * pow(0.5, -week / {_HALF_LIFE_WEEKS}) AS decimal(28,8)))) AS faded"
    )
    products = history.groupBy("stockcode").agg(decayed_units)
    forecasts = products.select("*", posexplode(lit(factors)).alias("week", "factor"))
    return forecasts.join(
        weekly_sales.filter("week >= 0"), ["stockcode", "week"], "left"
    ).selectExpr(
        "stockcode", "week", "faded * factor AS expected", "coalesce(units, 0) AS units"
    )


def find_best_scale_factor(backtest: DataFrame) -> float:
    """Return the scale factor for `expected` that minimizes absolute error, breaking ties by closeness to 1."""
    errors = (
        expr(f"sum(CAST(abs(units - expected * {percent} / 100) AS decimal(28,4)))")
        for percent in _PERCENTS
    )
    scored = zip(backtest.agg(*errors).first(), _PERCENTS)
    return min(scored, key=lambda pair: (pair[0] or 0, abs(pair[1] - 100)))[1] / 100


def forecast_demand(
    sales: DataFrame, first_week: date, horizon: int = 4, max_seasonality: float = 2.0
) -> DataFrame:
    """Return forecast and actual units for `horizon` weeks from `first_week`, for every product sold before it.

    The seasonal index is clipped to [1 / max_seasonality, max_seasonality], since one huge order can dominate a week.
    """
    week = (
        floor(datediff(to_date("invoicedate"), lit(first_week)) / 7)
        .cast("int")
        .alias("week")
    )
    valid_sales = sales.filter(
        "stockcode IS NOT NULL AND invoicedate IS NOT NULL AND quantity > 0"
    )
    weekly_sales = materialize(
        valid_sales.groupBy("stockcode", week).agg(F.sum("quantity").alias("units"))
    )
    backtest_sales = weekly_sales.filter("week < 0").withColumn(
        "week", col("week") + horizon
    )
    scale_factor = find_best_scale_factor(
        compute_mean_forecasts(backtest_sales, horizon, max_seasonality)
    )
    return compute_mean_forecasts(weekly_sales, horizon, max_seasonality).select(
        "stockcode",
        date_add(lit(first_week), col("week") * 7).alias("week_start"),
        col("units").alias("actual_units"),
        (col("expected") * scale_factor).alias("forecast_units"),
    )


def weekly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every product's units for the four weeks from 2 December 2024."""
    return forecast_demand(read_table(spark, data_dir, SALES.entity), FIRST_WEEK)
