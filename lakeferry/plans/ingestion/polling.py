"""Poll a source table for new rows until it becomes idle."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakeferry.contracts import WatermarkValue
from lakeferry.plans.ingestion.dataset import Ingestion
from lakeferry.shop import SALES
from lakeferry.sources.literals import literal, create_local_dataframe
from lakeferry.sources.tables import read_contract, read_settings_files, read_table
from lakeferry.storage.lake import Lake
from lakeferry.streaming.runner import drain, in_background, raise_if_failed

log = logging.getLogger(__name__)

# Polling stops after this many consecutive empty polls.
MAX_EMPTY_POLLS = 5

FIRST_QUARTERLY_POLL = datetime(2023, 4, 1)

_POLL_SCHEMA = (
    "poll_no int, poll_at timestamp_ntz, rows_landed bigint, mark_before timestamp_ntz, mark_after timestamp_ntz,"
    " empty_polls int"
)


class Poll(NamedTuple):
    poll_no: int
    poll_at: datetime
    rows_landed: int
    mark_before: WatermarkValue
    mark_after: WatermarkValue
    empty_polls: int


class PollingRun(NamedTuple):
    polls: list[Poll]
    stopped_by: str


def wall_clock_schedule(
    interval_seconds: float, stop_event: threading.Event
) -> Iterator[datetime]:
    """Yield the current UTC time, waiting `interval_seconds` after each poll finishes, until `stop_event` is set."""
    while not stop_event.is_set():
        yield datetime.now(timezone.utc).replace(tzinfo=None)
        stop_event.wait(interval_seconds)


def quarterly_schedule(start: datetime) -> Iterator[datetime]:
    for month in count(start.year * 12 + start.month - 1, 3):
        yield datetime(month // 12, month % 12 + 1, 1)


def poll_until_idle(
    ingestion: Ingestion,
    read_source: Callable[[datetime, WatermarkValue], DataFrame],
    schedule: Iterable[datetime],
    idle_seconds: float = float("inf"),
) -> PollingRun:
    """On each poll, publish rows from `read_source` above the saved watermark while a background stream lands them.

    `stopped_by` is 'empty_polls' after five consecutive empty polls, 'idle' after `idle_seconds` without
    new rows, or 'signal' when the schedule is exhausted. All published rows land before this returns.
    """
    polls, stopped_by = [], "signal"
    empty_polls, last_active_at = 0, None
    writers = ingestion.landing()
    with in_background(writers) as queries:
        for poll_no, poll_at in enumerate(schedule, start=1):
            raise_if_failed(queries)
            watermark = ingestion.mark()
            row_count = ingestion.publish_table(read_source(poll_at, watermark))
            empty_polls = 0 if row_count else empty_polls + 1
            last_active_at = (
                poll_at if row_count or last_active_at is None else last_active_at
            )
            polls.append(
                Poll(
                    poll_no,
                    poll_at,
                    row_count,
                    watermark,
                    ingestion.mark() if row_count else watermark,
                    empty_polls,
                )
            )
            if empty_polls >= MAX_EMPTY_POLLS:
                stopped_by = "empty_polls"
                break
            if (poll_at - last_active_at).total_seconds() >= idle_seconds:
                stopped_by = "idle"
                break
    # With a broker, a final batch smaller than the flush count stays pending until explicitly drained.
    drain(writers)
    log.info(
        "%s: stopped by %s after %d polls",
        ingestion.contract.entity,
        stopped_by,
        len(polls),
    )
    return PollingRun(polls, stopped_by)


def transactions_polling_ingest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the sales by simulating quarterly polls, and return one row per poll."""
    ingestion = Ingestion(SALES, Lake(spark, lake_dir))
    sales = read_table(spark, data_dir, SALES.entity)
    run = poll_until_idle(
        ingestion, _make_as_of_reader(sales), quarterly_schedule(FIRST_QUARTERLY_POLL)
    )
    return create_local_dataframe(spark, run.polls, _POLL_SCHEMA)


def continuous_ingestion_service(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    stop_event: threading.Event | None = None,
    poll_seconds: float | None = 2,
) -> DataFrame:
    """Poll the sales table in real time, resuming from saved state, and return the polls and the stop reason.

    Each poll re-reads the table to pick up new files. Polls are `poll_seconds` apart. The short default
    suits catching up on a static table, which only ends after five empty polls. For a table that is still
    being loaded, pass None to use the contract's 30-second interval, as `ingest --follow` does.
    """
    contract = read_contract(spark, data_dir, "retail_transactions.yaml")
    ingestion = Ingestion(contract, Lake(spark, lake_dir))
    ingestion.adopt_state(read_settings_files(spark, data_dir, "state_files"))
    schedule = wall_clock_schedule(
        contract.flush_seconds if poll_seconds is None else poll_seconds,
        stop_event or threading.Event(),
    )
    run = poll_until_idle(
        ingestion,
        lambda _poll_at, _watermark: read_table(spark, data_dir, SALES.entity),
        schedule,
        contract.idle_seconds,
    )
    return create_local_dataframe(spark, run.polls, _POLL_SCHEMA).withColumn(
        "stopped_by", lit(run.stopped_by)
    )


def _make_as_of_reader(
    table: DataFrame,
) -> Callable[[datetime, WatermarkValue], DataFrame]:
    return lambda poll_at, _watermark: table.filter(col("loaded_at") < literal(poll_at))
