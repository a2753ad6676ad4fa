"""Helpers for running streaming writers. Jobs define what to write; the caller chooses how long they run."""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakeferry.storage.table import Table

Writers = Sequence[DataStreamWriter]


def is_new_batch(table: Table, batch_no: int) -> bool:
    """Return whether `batch_no` is newer than the table's last committed batch. A restart may replay a batch."""
    return batch_no > table.notes().get("batch_no", -1)


@contextmanager
def started(writers: Writers, **trigger: object) -> Iterator[list[StreamingQuery]]:
    """Run writers concurrently from their checkpoints, and stop them all on exit."""
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            queries.append(writer.trigger(**trigger).start())
            stack.callback(queries[-1].stop)
        yield queries


def drain(writers: Writers) -> None:
    """Process all available data, including the last partial batch, then stop."""
    with started(writers, availableNow=True) as queries:
        for query in queries:
            query.awaitTermination()


def run_one_batch(writers: Writers) -> None:
    """Process one micro-batch and stop, even if more data is available."""
    # The first batch starts immediately, and the 100-year trigger interval prevents a second one.
    with started(writers, processingTime="36500 days") as queries:
        for query in queries:
            while not query.awaitTermination(0.05) and not query.status[
                "message"
            ].startswith("Waiting"):
                continue


@contextmanager
def in_background(
    writers: Writers, every_seconds: float = 1
) -> Iterator[list[StreamingQuery]]:
    """Run writers for the duration of a `with` block, processing all available data before stopping."""
    with started(writers, processingTime=f"{every_seconds} seconds") as queries:
        yield queries
        for query in queries:
            query.processAllAvailable()


def raise_if_failed(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        if (error := query.exception()) is not None:
            raise error


def run_until_idle(
    writers: Writers,
    idle_seconds: float,
    stop_event: threading.Event,
    every_seconds: float = 1,
) -> None:
    """Keep writers running until no row has arrived for `idle_seconds`, or `stop_event` is set."""
    with in_background(writers, every_seconds) as queries:
        seen_batches, last_active_at = set(), time.monotonic()
        while time.monotonic() - last_active_at < idle_seconds and not stop_event.wait(
            every_seconds
        ):
            raise_if_failed(queries)
            recent_batches = {
                (p.id, p.batchId)
                for query in queries
                for p in query.recentProgress
                if p.numInputRows
            }
            if recent_batches - seen_batches or any(
                query.status["isDataAvailable"] for query in queries
            ):
                seen_batches, last_active_at = recent_batches, time.monotonic()
