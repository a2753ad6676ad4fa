"""Document fingerprints that support decoding paragraph-level differences.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of a text's
paragraph digests. Each digest is inserted into one cell in each of three subtables. Subtracting two tables
cancels the paragraphs common to both versions. The difference is decoded by peeling: a pure cell (one that
holds a single digest) yields its digest, and removing that digest exposes more pure cells, until the table
is empty or no pure cell remains. If decoding fails, `compare_texts` retries with tables twice the size.

A paragraph is a non-blank line, trimmed of leading and trailing spaces, tabs and carriage returns.
Paragraph order and duplicates are ignored. Null text is treated as empty, and two texts without
paragraphs have a similarity of 1. These are row-wise column functions and require no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    split,
    transform,
    unhex,
    xxhash64,
)

from lakeferry.llm.batches import MIB, sliced_udf
from lakeferry.llm.hashing import mixed, hash_multipliers
from lakeferry.llm.ragged import RaggedArray, as_struct, run_offsets

NUM_SUBTABLES = 3
FINGERPRINT_CELLS = 24

DIFFERENCE_TYPE = (
    "removed array<bigint>, added array<bigint>, likeness double, cells int"
)

# Each cell holds four values modulo 2^32: a count, and sums of the digests' low halves, high halves and checksums.
_FIELDS_PER_CELL = 4
_SALTS = hash_multipliers(NUM_SUBTABLES)
_DIGESTS_PER_BATCH = 16_384


def distinct_paragraphs(text: Column | str) -> Column:
    """Return the distinct paragraphs of a text. A paragraph's digest is its `xxhash64`."""
    lines = transform(
        split(coalesce(text, lit("")), "\n"), lambda line: btrim(line, lit(" \t\r"))
    )
    return array_distinct(array_remove(lines, ""))


def fingerprint(text: Column | str) -> Column:
    """Return a text's hex-encoded IBLT of `FINGERPRINT_CELLS` cells. Equal texts have equal fingerprints."""
    return lower(
        F.hex(
            sliced_udf(_build_fingerprints, "binary", _DIGESTS_PER_BATCH)(
                _hash_paragraphs(text)
            )
        )
    )


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Like `compare_texts`, but for stored fingerprints. Return null if either is null or the diff is too large."""
    return sliced_udf(_compare_stored, DIFFERENCE_TYPE, MIB)(unhex(old), unhex(new))


def compare_texts(old: Column | str, new: Column | str) -> Column:
    """Diff two versions of a text by subtracting their IBLTs, doubling the table size until decoding succeeds.

    Returns a struct of the `removed` and `added` digests, `likeness` (the Jaccard similarity of the
    paragraph sets) and the number of `cells` required.
    """
    return sliced_udf(_compare_with_resizing, DIFFERENCE_TYPE, _DIGESTS_PER_BATCH)(
        _hash_paragraphs(old), _hash_paragraphs(new)
    )


def _hash_paragraphs(text: Column | str) -> Column:
    return array_distinct(
        transform(distinct_paragraphs(text), lambda paragraph: xxhash64(paragraph))
    )


def _build_fingerprints(digests: pa.Array) -> pa.Array:
    tables = (
        _build_tables(digests, FINGERPRINT_CELLS)
        .transpose(1, 0, 2)
        .astype("<u4")
        .ravel()
    )
    return RaggedArray(
        tables, _FIELDS_PER_CELL * FINGERPRINT_CELLS * np.arange(len(digests) + 1)
    ).to_binary()


def _compare_stored(old: pa.Array, new: pa.Array) -> pa.Array:
    empty = bytes(4 * _FIELDS_PER_CELL * FINGERPRINT_CELLS)
    is_valid = pc.and_(
        *(
            pc.equal(pc.binary_length(side), len(empty)).fill_null(False)
            for side in (old, new)
        )
    )
    flat_tables = (
        RaggedArray.of(pc.if_else(is_valid, side, empty)).values.view("<u4")
        for side in (old, new)
    )
    diffs = _decode_difference(
        *(
            side.reshape(-1, _FIELDS_PER_CELL, FINGERPRINT_CELLS).transpose(1, 0, 2)
            for side in flat_tables
        )
    )
    return pc.if_else(is_valid, diffs, pa.scalar(None, diffs.type))


def _compare_with_resizing(old: pa.Array, new: pa.Array) -> pa.Array:
    pending = np.arange(len(old))
    num_cells = FINGERPRINT_CELLS
    rows, results = [], []
    while len(pending):
        diffs = _decode_difference(
            _build_tables(old.take(pending), num_cells),
            _build_tables(new.take(pending), num_cells),
        )
        is_decoded = diffs.is_valid().to_numpy(zero_copy_only=False)
        rows.append(pending[is_decoded])
        results.append(diffs.drop_null())
        pending = pending[~is_decoded]
        num_cells = 2 * num_cells
    return pa.concat_arrays(results).take(np.argsort(np.concatenate(rows)))


def _build_tables(column: pa.Array, num_cells: int) -> np.ndarray:
    """Build one IBLT per list of digests. The result is indexed by field, row and cell."""
    digests = RaggedArray.of(column)
    tables = np.zeros((_FIELDS_PER_CELL, len(digests), num_cells), np.uint32)
    _insert(tables, digests.rows, digests.values.view(np.uint64), np.uint32(1))
    return tables


def _insert(
    tables: np.ndarray, rows: np.ndarray, digests: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Add each digest to its row's table, scaled by `weights` modulo 2^32, and return the updated cell indices."""
    subtable_size = tables.shape[2] // NUM_SUBTABLES
    cell_offsets = (mixed(digests ^ _SALTS[:, None]) % np.uint64(subtable_size)).astype(
        np.int64
    )
    cells = (
        (rows * NUM_SUBTABLES + np.arange(NUM_SUBTABLES)[:, None]) * subtable_size
        + cell_offsets
    ).ravel()
    for field, value in zip(
        tables,
        (np.ones_like(digests), digests, digests >> np.uint64(32), mixed(digests)),
    ):
        np.add.at(
            field.reshape(-1),
            cells,
            np.tile(value.astype(np.uint32) * weights, NUM_SUBTABLES),
        )
    return cells


def _decode_difference(old: np.ndarray, new: np.ndarray) -> pa.Array:
    """Decode the difference between each pair of tables, returning null where peeling fails."""
    _, num_rows, num_cells = old.shape
    residual = np.ascontiguousarray(old - new)
    rows, digests, signs = _peel(residual)
    order = np.lexsort((digests, rows))
    removed, added = (
        RaggedArray.by_lengths(
            digests[indices], np.bincount(rows[indices], minlength=num_rows)
        )
        for indices in (order[signs[order] == 1], order[signs[order] != 1])
    )
    old_sizes = old[0].sum(axis=1, dtype=np.int64) // NUM_SUBTABLES
    union_sizes = old_sizes + added.lengths
    jaccard = np.where(
        union_sizes > 0, (old_sizes - removed.lengths) / np.maximum(union_sizes, 1), 1.0
    )
    diffs = as_struct(
        removed=removed.to_lists(),
        added=added.to_lists(),
        likeness=jaccard,
        cells=np.full(num_rows, num_cells, np.int32),
    )
    return diffs.take(pa.array(np.arange(num_rows), mask=residual.any(axis=(0, 2))))


def _peel(tables: np.ndarray) -> tuple[np.ndarray, ...]:
    """Peel pure cells in place until none remain, and return the recovered rows, digests and signs."""
    counts, low_sums, high_sums, checksums = tables.reshape(_FIELDS_PER_CELL, -1)
    cells, recovered = np.arange(len(counts)), []
    # Each pass empties at least one cell of every table that can still be peeled, which bounds the iterations.
    for _ in range(tables.shape[2]):
        cells = cells[np.abs(counts[cells].view(np.int32)) == 1]
        signs = counts[cells]
        digests = (high_sums[cells] * signs).astype(np.uint64) << np.uint64(
            32
        ) | low_sums[cells] * signs
        rows = cells // tables.shape[2]
        pure = np.flatnonzero(
            checksums[cells] * signs == mixed(digests).astype(np.uint32)
        )
        pure = pure[np.lexsort((digests[pure], rows[pure]))]
        pure = pure[run_offsets(rows[pure], digests[pure])[:-1]]
        recovered.append((rows[pure], digests[pure].view(np.int64), signs[pure]))
        if not len(pure):
            break
        cells = _insert(tables, rows[pure], digests[pure], -signs[pure])
    return tuple(map(np.concatenate, zip(*recovered)))
