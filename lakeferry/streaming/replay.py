"""Replay historical data as a stream in batches of manageable size, stopping and restarting once partway.

The source is always read in place, and Spark's checkpoint tracks which files have been processed, so
a later run picks up exactly the files that were added.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, concat_ws, create_map, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from lakeferry.errors import SourceError
from lakeferry.operators.reuse import cached
from lakeferry.sources.topics import TOPIC_PARTITION_COLUMNS
from lakeferry.streaming.runner import Writers, drain, run_one_batch, started

BatchHandler = Callable[[DataFrame, int], None]

# Batch numbers reserved per micro-batch, so they keep increasing if a stream's sub-batch count changes.
_MAX_SUB_BATCHES = 1000


class PausedBetweenParts(Exception):
    """Raised to stop a query partway through a micro-batch, which is replayed on restart."""


def get_offset_ranges(messages: DataFrame) -> list[tuple[str, int, int, int]]:
    """Return (topic, partition, min offset, max offset) for each topic partition."""
    return sorted(
        map(
            tuple,
            messages.groupBy(*TOPIC_PARTITION_COLUMNS)
            .agg(F.min("msg_offset"), F.max("msg_offset"))
            .collect(),
        )
    )


def advance_offsets(positions: list[list], batch: DataFrame) -> list[list]:
    """Return the highest offset of each topic partition after a batch, for jobs that require ordered messages.

    Logs are append-only, so this raises SourceError if the batch has an offset at or below the previous `positions`.
    """
    max_offsets = {(topic, partition): offset for topic, partition, offset in positions}
    for topic, partition, first_offset, last_offset in get_offset_ranges(batch):
        if first_offset <= max_offsets.get((topic, partition), first_offset - 1):
            raise SourceError(
                f"offset {first_offset} of {topic}, partition {partition}, came after a higher one"
            )
        max_offsets[topic, partition] = last_offset
    return [[*key, offset] for key, offset in max_offsets.items()]


def by_offset(messages: DataFrame, parts: int) -> Column:
    """Return each row's sub-batch index by splitting each topic partition's offsets into equal ranges."""
    map_entries = [
        literal
        for topic, partition, first_offset, last_offset in get_offset_ranges(messages)
        for literal in (
            lit(f"{topic} {partition}"),
            expr(
                f"array({first_offset}L, {(last_offset - first_offset) // parts + 1}L)"
            ),
        )
    ]
    start_and_width = create_map(*map_entries)[concat_ws(" ", *TOPIC_PARTITION_COLUMNS)]
    return (
        call_function("div", col("msg_offset") - start_and_width[0], start_and_width[1])
        if map_entries
        else lit(0)
    )


class Parts:
    """Passes each micro-batch to its handler as `num_sub_batches` sub-batches, which commit sequentially.

    A file stream reads at least one whole file per batch, however large it is. `split_fn` assigns each
    row to a sub-batch, and must be deterministic when a micro-batch is replayed.
    """

    def __init__(
        self,
        num_sub_batches: int = 1,
        split_fn: Callable[[DataFrame, int], Column] = by_offset,
    ):
        if not 1 <= num_sub_batches <= _MAX_SUB_BATCHES:
            raise ValueError(
                f"a micro-batch has between 1 and {_MAX_SUB_BATCHES} parts"
            )
        self._count = num_sub_batches
        self._cut = split_fn
        self._pausing = False

    def writer(
        self,
        stream: DataFrame,
        checkpoint: str,
        handler: BatchHandler,
        cache: bool = True,
    ) -> DataStreamWriter:
        """Return a writer that calls `handler` per sub-batch. Without `cache`, each pass rereads the source."""

        def process_sub_batches(batch: DataFrame, batch_no: int) -> None:
            with cached(batch) if cache else nullcontext():
                sub_batch_column = (
                    self._cut(batch, self._count) if self._count > 1 else lit(0)
                )
                for index in range(self._count):
                    if index and self._pausing:
                        raise PausedBetweenParts
                    handler(
                        batch.filter(sub_batch_column == index),
                        batch_no * _MAX_SUB_BATCHES + index,
                    )

        return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
            process_sub_batches
        )

    def replay(self, writers: Writers) -> None:
        """Stop this splitter's writers after their first sub-batch, then restart from the checkpoints to finish."""
        self._pausing = True
        try:
            with started(writers, availableNow=True) as queries:
                for query in queries:
                    try:
                        query.awaitTermination()
                    except StreamingQueryException as error:
                        if PausedBetweenParts.__name__ not in str(error):
                            raise
        finally:
            self._pausing = False
        drain(writers)


NO_SPLIT = Parts()


def replay(writers: Writers) -> None:
    """Stop after the first micro-batch, then restart from the checkpoints to finish."""
    run_one_batch(writers)
    drain(writers)
