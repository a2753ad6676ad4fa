"""Check returns against the customer's purchases in the preceding 30 days.

A stream-stream join would pair every return with every sale of a hot (customer, product) key. Instead,
sales and returns are aggregated per timestamp, and a running sum gives each return's lookback window totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    expr,
    floor,
    lit,
    to_date,
    unix_date,
    when,
)

from lakeferry.operators.reuse import cached, materialize
from lakeferry.operators.running import running_sum
from lakeferry.shop import SALES
from lakeferry.sources.tables import stream_table
from lakeferry.storage.lake import Lake
from lakeferry.streaming.replay import replay
from lakeferry.streaming.runner import Writers, is_new_batch

RETURN_CHECKS = "audit/return_checks"
MOVEMENTS = "silver/customer_movements"

# The lookback window for matching sales to a return, and the load delay beyond which rows are ignored.
RETURN_WINDOW_DAYS = 30
MAX_LOAD_DELAY_DAYS = 7

_KEYS = ["customerid", "stockcode"]


def aggregate_movements(sales: DataFrame) -> DataFrame:
    """Sum units returned and bought per customer, product and timestamp, excluding rows loaded too late."""
    is_eligible = f"quantity != 0 AND loaded_at <= invoicedate + INTERVAL {MAX_LOAD_DELAY_DAYS} DAYS"
    return (
        sales.dropna(subset=_KEYS)
        .filter(is_eligible)
        .groupBy(*_KEYS, "invoicedate")
        .agg(
            expr("date(invoicedate) AS day"),
            expr("-sum(least(quantity, 0)) AS returned"),
            expr("count_if(quantity > 0) AS lines"),
            expr("sum(greatest(quantity, 0)) AS bought"),
        )
    )


def check_returns(movements: DataFrame) -> DataFrame:
    """Compare the units returned at each timestamp with the sales in its lookback window."""
    # Periods are as long as the window, so a sale matters only if its own period or the next has a return.
    bucketed = movements.withColumn(
        "period", floor(unix_date("day") / RETURN_WINDOW_DAYS)
    )
    relevant_periods = bucketed.filter("returned > 0").selectExpr(
        *_KEYS, "explode(array(period - 1, period)) AS period"
    )
    deltas = bucketed.join(
        materialize(relevant_periods.distinct()), [*_KEYS, "period"], "left_semi"
    ).selectExpr(
        *_KEYS,
        f"""stack(2,
            invoicedate, returned, lines, bought,
            invoicedate + INTERVAL {RETURN_WINDOW_DAYS} DAYS + INTERVAL 1 MICROSECOND, 0L, -lines, -bought
        ) AS (time, returned, lines, bought)""",
    )
    net_deltas = deltas.groupBy(*_KEYS, "time").agg(
        *(F.sum(name).alias(name) for name in ("returned", "lines", "bought"))
    )
    window_sums = {"sale_lines": col("lines"), "bought_units": col("bought")}
    returns = running_sum(
        net_deltas, window_sums, _KEYS, to_date("time"), ["time"]
    ).filter("returned > 0")
    return returns.selectExpr(
        *_KEYS,
        "time AS returned_at",
        "returned AS returned_units",
        *window_sums,
        "returned > bought_units AS exceeds",
    )


def get_affected_history(history: DataFrame, new_movements: DataFrame) -> DataFrame:
    """Select the history needed to recheck returns affected by `new_movements`: same keys, within the window."""
    min_day, max_day = (
        lit(day).cast("date")
        for day in new_movements.agg(F.min("day"), F.max("day")).first()
    )
    history_in_range = history.filter(
        col("day").between(
            date_sub(min_day, RETURN_WINDOW_DAYS), date_add(max_day, RETURN_WINDOW_DAYS)
        )
    )
    # Skip earlier returns: they can't have changed, and their windows extend beyond the range that is read.
    returned = when(col("day") >= min_day, col("returned")).otherwise(0)
    return history_in_range.join(
        new_movements.select(*_KEYS), _KEYS, "left_semi"
    ).withColumn("returned", returned)


def maintain_return_checks(sales: DataFrame, lake: Lake) -> Writers:
    """Return writers that keep the stored checks up to date, even when a sale arrives after its return."""
    history_table = lake.table(MOVEMENTS)
    checks_table = lake.table(RETURN_CHECKS)

    def update_checks(batch: DataFrame, batch_no: int) -> None:
        with cached(aggregate_movements(batch)) as movements:
            if is_new_batch(history_table, batch_no):
                # Sort by day so that date filters can skip most files.
                history_table.append(
                    movements.orderBy("day", *_KEYS, "invoicedate"), batch_no=batch_no
                )
            updates = check_returns(
                get_affected_history(history_table.read(), movements)
            )
            checks_table.merge(
                updates.selectExpr("*", f"{batch_no}L AS batch_no"),
                [*_KEYS, "returned_at"],
                ["batch_no"],
            )

    projected_sales = sales.select(*_KEYS, "invoicedate", "quantity", "loaded_at")
    return [
        projected_sales.writeStream.option(
            "checkpointLocation", lake.checkpoint(RETURN_CHECKS)
        ).foreachBatch(update_checks)
    ]


def stream_return_check(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Stream the loaded sales, and flag the returns that exceed recent purchases."""
    lake = Lake(spark, lake_dir)
    replay(maintain_return_checks(stream_table(spark, data_dir, SALES.entity), lake))
    return lake.read(RETURN_CHECKS).drop("batch_no")
