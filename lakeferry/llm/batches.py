"""Utilities for splitting, coalescing and aligning Arrow record batches within a task."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from lakeferry.llm.ragged import RaggedArray, run_offsets

KIB = 1024
MIB = 1024 * KIB

# Text chunk size that keeps the working set in the CPU cache.
CACHE_BYTES = 128 * KIB

Batches = Iterable[pa.RecordBatch]


def release_memory() -> None:
    """Return freed memory to the OS. Spark keeps idle Python workers alive, and each would retain its peak usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        malloc_trim(0)


def sliced_udf(
    kernel: Callable[..., pa.Array], return_type: str, max_size: int = CACHE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `kernel` on slices with at most `max_size` bytes or items in the first column."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        row_slices = RaggedArray.of(columns[0]).cuts(max_size)
        result = pa.concat_arrays(
            [
                kernel(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )
        release_memory()
        return result

    return arrow_udf(apply_in_slices, return_type)


def split_batches(batches: Batches, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most `max_bytes` of `text`. An oversized row gets its own batch."""
    for batch in batches:
        for row_slice in RaggedArray.of(batch["text"]).cuts(max_bytes):
            yield batch[row_slice]
    release_memory()


def coalesce_batches(batches: Batches, min_rows: int) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches so each has at least `min_rows` rows, except possibly the last."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)


def align_batches_to_groups(
    batches: Batches, key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch so consecutive rows with equal keys share a batch. Keys must be numeric and group sizes bounded."""
    buffer = []
    for batch in filter(len, batches):
        last_group_start = run_offsets(*(batch[key].to_numpy() for key in key_cols))[-2]
        if last_group_start or (
            buffer and any(buffer[-1][key][-1] != batch[key][0] for key in key_cols)
        ):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)
