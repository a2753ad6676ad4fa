"""Ragged arrays that store variable-length texts or lists in one NumPy array for vectorized batch processing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row i is `values[offsets[i] : offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> RaggedArray:
        """Build a ragged array from an Arrow binary or numeric list column. Null rows become empty rows."""
        if pa.types.is_list(column.type):
            lengths = pc.list_value_length(column).fill_null(0).to_numpy()
            return cls.by_lengths(
                column.flatten().to_numpy(zero_copy_only=False), lengths
            )
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def by_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> RaggedArray:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def ends(self) -> np.ndarray:
        return self.offsets[1:]

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def cuts(self, max_values: int) -> Iterator[slice]:
        """Yield slices of consecutive rows with at most `max_values` values; a longer row gets its own slice."""
        start = 0
        while start < len(self):
            stop = max(
                start + 1,
                int(
                    np.searchsorted(
                        self.offsets, self.offsets[start] + max_values, "right"
                    )
                )
                - 1,
            )
            yield slice(start, stop)
            start = stop

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        offsets = pa.py_buffer((self.offsets * self.values.itemsize).astype(np.int64))
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        ).cast(pa.binary())

    def to_lists(self) -> pa.Array:
        return as_lists(pa.array(self.values), self.offsets)


def as_lists(items: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def as_struct(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def min_by_label(labels: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each element, return the minimum value with the same label. Labels must be less than `len(labels)`."""
    min_values = np.full(len(labels), np.iinfo(np.int64).max)
    np.minimum.at(min_values, labels, values)
    return min_values[labels]
