"""Exact substring deduplication across documents, using a distributed suffix sort.

A *window* is the first `min_bytes` bytes of a suffix. Its *anchor* (minimizer) is the half-window inside
it with the smallest hash, so equal windows have equal anchors. Consecutive windows with the same anchor
form a *segment*, which stores their bytes once. The suffix array is partitioned by anchor:

1. Shuffle the anchor hashes to find those that occur in more than one document. No other suffix
   can be a duplicate, so most of the corpus is never sorted.
2. Shuffle the segments of the shared anchors by anchor, and sort their suffixes with `suffix_sort`.
   Equal windows are then adjacent, and all but the earliest document's are marked as duplicates.
3. Join the duplicate spans back to the documents and remove them.

Three measures keep frequent passages from skewing a single task. Identical texts have identical
suffixes, so only the earliest copy is sorted. Each task deduplicates its own rows before the shuffle
and forwards only the first occurrence. And the windows of a *hot* anchor, which may occur in any
number of contexts, are partitioned individually.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    size,
    struct,
    when,
    xxhash64,
)

from lakeferry.llm.batches import (
    CACHE_BYTES,
    MIB,
    Batches,
    coalesce_batches,
    split_batches,
    sliced_udf,
    align_batches_to_groups,
)
from lakeferry.llm.frames import (
    most_frequent,
    alias_columns,
    private,
    split_by_bloom_filter,
    checkpoint_and_cleanup,
    text_bytes,
    total_bytes,
    with_struct_fields,
    left_join_as_struct,
)
from lakeferry.llm.hashing import PrefixHashes, mixed
from lakeferry.llm.ragged import (
    RaggedArray,
    as_lists,
    as_struct,
    concat_ranges,
    run_offsets,
    min_by_label,
)
from lakeferry.llm.suffix_sort import rank_suffixes

_ANCHORS_PER_BUCKET = 500_000
_SEGMENTS_PER_SORT = 30_000
_HOT_ANCHOR_THRESHOLD = 50_000
_MAX_HOT_ANCHORS = 1_000_000
_LOW_32_MASK = 0xFFFFFFFF

# A segment with all its `starts` in one document. Null `bytes` marks a segment already known to be a duplicate.
_SEGMENT_SCHEMA = "anchor bigint, id bigint, text_hash bigint, starts array<int>, length int, lead int, bytes binary"
_SPAN_SCHEMA = "id bigint, text_hash bigint, start bigint, end bigint"


def find_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    whole_characters: bool = False,
    crowd: int = _HOT_ANCHOR_THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find all bytes covered by a substring of `min_bytes` bytes that also occurs in a document with a smaller id.

    Adds `n_bytes`, `removed` (the maximal duplicate spans, as UTF-8 byte offsets `start` and exclusive `end`)
    and `kept` (the remaining bytes). With `whole_characters`, partially covered characters are retained so
    that `kept` is valid text. Anchors with more than `crowd` occurrences are treated as hot keys, which
    affects only the execution plan.

    Null text is treated as empty. Duplicates within a single document are retained. Rows with the same id
    are not deduplicated against each other, so identical rows get identical results, and rows with a null
    id are excluded from matching. Task memory grows with the longest text. Empty input returns no rows.
    """
    result_column = private("result")
    annotated = _with_dedup_result(
        docs, result_column, min_bytes, whole_characters, crowd, id_column, text_column
    )
    return with_struct_fields(annotated, col(result_column)).drop(result_column)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by `find_duplicate_substrings`, preserving whole characters and the input columns.

    Documents reduced to whitespace or nothing are dropped. Those without duplicates are unchanged, even if null.
    """
    result_column = private("result")
    annotated = _with_dedup_result(
        docs,
        result_column,
        min_bytes,
        True,
        _HOT_ANCHOR_THRESHOLD,
        id_column,
        text_column,
    )
    is_unchanged = size(col(result_column)["removed"]) == 0
    deduped_text = col(result_column)["kept"].cast("string")
    # Use explode because a filter would be pushed down below the removal UDF and evaluate it again.
    text_array = when(is_unchanged, array(text_column)).when(
        deduped_text.rlike(r"\S"), array(deduped_text)
    )
    return annotated.withColumn(text_column, explode(text_array)).drop(result_column)


def _with_dedup_result(
    docs: DataFrame,
    name: str,
    min_bytes: int,
    whole_characters: bool,
    crowd: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    text = text_bytes(text_column)
    join_keys = {"id": col(id_column).cast("bigint"), "text_hash": xxhash64(text)}
    corpus = docs.select(*alias_columns(join_keys), text.alias("text")).filter(
        f"id IS NOT NULL AND length(text) >= {min_bytes}"
    )

    distinct_docs, exact_duplicate_spans = _deduplicate_exact(corpus)
    shared = checkpoint_and_cleanup(
        _find_shared_anchors(distinct_docs, min_bytes, crowd)
    )
    by_document = (
        _find_duplicate_spans(distinct_docs, shared, min_bytes, crowd)
        .union(exact_duplicate_spans)
        .repartition(*join_keys)
    )
    spans = checkpoint_and_cleanup(
        by_document.groupBy(*join_keys).agg(
            collect_set(struct("start", "end")).alias("spans")
        )
    )

    result_type = (
        "n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    )
    remove_spans_udf = sliced_udf(
        partial(_cut, whole_characters=whole_characters), result_type, MIB
    )
    return left_join_as_struct(docs, join_keys, spans, name).withColumn(
        name, remove_spans_udf(text, col(name)["spans"])
    )


def _deduplicate_exact(corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each distinct text with its smallest id, and a full-text span for each later duplicate."""
    duplicate_hashes = checkpoint_and_cleanup(
        corpus.groupBy("text_hash").count().filter("count > 1")
    )
    candidates, unique_docs = split_by_bloom_filter(
        corpus, duplicate_hashes, ["text_hash"]
    )
    earliest_docs = checkpoint_and_cleanup(
        candidates.groupBy("text_hash", "text").agg(F.min("id").alias("id"))
    )
    duplicates = candidates.join(
        earliest_docs.withColumnRenamed("id", "first_id"), ["text_hash", "text"]
    ).filter("id > first_id")
    spans = duplicates.selectExpr(
        "id", "text_hash", "0L AS start", "bigint(length(text)) AS end"
    )
    return unique_docs.unionByName(earliest_docs), checkpoint_and_cleanup(spans)


def _find_shared_anchors(corpus: DataFrame, min_bytes: int, crowd: int) -> DataFrame:
    """Pair each document `id` with each 32-bit `anchor` it may share; only some rows hold the anchor's count in `n`."""
    # There are about four anchors per window length.
    buckets = max(
        1, ceil(4 * total_bytes(corpus, "text") / min_bytes / _ANCHORS_PER_BUCKET)
    )
    # A task's output depends on which rows share a batch, so sort to keep task retries deterministic.
    blocks = corpus.sortWithinPartitions("id", "text_hash").mapInArrow(
        partial(_partition_anchors, min_bytes=min_bytes, buckets=buckets),
        "bucket bigint, anchors array<int>, ids array<bigint>, counts array<int>",
    )
    by_bucket = blocks.repartition("bucket").sortWithinPartitions("bucket")
    return by_bucket.mapInArrow(
        partial(_filter_shared_anchors, crowd=crowd), "id bigint, anchor int, n bigint"
    )


def _find_duplicate_spans(
    corpus: DataFrame, shared: DataFrame, min_bytes: int, crowd: int
) -> DataFrame:
    """Return the spans to remove from each document. Spans may overlap."""
    counts = (
        shared.filter(col("n") > crowd).groupBy("anchor").agg(F.max("n").alias("n"))
    )
    hot_anchors = np.sort(
        most_frequent(counts, _MAX_HOT_ANCHORS).toArrow()["anchor"].to_numpy()
    )
    anchors_by_doc = (
        shared.repartition("id")
        .groupBy("id")
        .agg(collect_list("anchor").alias("anchors"))
    )
    segments = corpus.join(anchors_by_doc, "id").mapInArrow(
        partial(_emit_segments, min_bytes=min_bytes, crowded=hot_anchors),
        _SEGMENT_SCHEMA,
    )
    # Adjacent segments overlap and so compress well, and checkpointing them frees the shuffled texts.
    by_anchor = (
        checkpoint_and_cleanup(segments)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "id")
    )
    return by_anchor.mapInArrow(
        partial(_emit_duplicate_spans, min_bytes=min_bytes), _SPAN_SCHEMA
    )


class _Segments(NamedTuple):
    """Segments of a batch of texts; `lead` is the anchor's offset from the start of its segment."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray

    def pick(self, selector: np.ndarray) -> _Segments:
        return _Segments(*(field[selector] for field in self))


def _extract_segments(texts: RaggedArray, min_bytes: int) -> _Segments:
    """Extract all segments from `texts`. Each text must be at least one window long."""
    anchor_bytes = (min_bytes + 1) // 2
    num_candidates = min_bytes - anchor_bytes + 1
    chunk_segments = []
    for rows in texts.cuts(CACHE_BYTES):
        chunk = texts[rows]
        hashes = PrefixHashes(chunk.values).rolling(anchor_bytes).view(np.int64)
        # Pack the position into the low bits, so the minimum also gives its position and the leftmost wins ties.
        rolling_min = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes))
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step

        is_boundary = np.concatenate(
            [[True], rolling_min[1:] != rolling_min[:-1], [True]]
        )
        is_boundary[chunk.starts] = is_boundary[chunk.ends - min_bytes + 1] = True
        boundaries = np.flatnonzero(is_boundary)
        row = np.searchsorted(chunk.offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] + min_bytes <= chunk.ends[row]
        start = boundaries[:-1][in_bounds]
        length = np.diff(boundaries)[in_bounds] + min_bytes - 1
        anchor_pos = rolling_min[start] & _LOW_32_MASK
        anchor = mixed(hashes[anchor_pos]).view(np.int64)
        chunk_segments.append(
            (
                row[in_bounds] + rows.start,
                start + texts.offsets[rows.start],
                length,
                anchor_pos - start,
                anchor,
            )
        )
    return _Segments(*map(np.concatenate, zip(*chunk_segments)))


def _pack_row_anchor_keys(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Pack each batch row index and the low 32 bits of its anchor into one 64-bit key."""
    return (rows << 32) | (anchors.astype(np.int64) & _LOW_32_MASK)


def _partition_anchors(
    batches: Batches, min_bytes: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit each distinct anchor of a batch with its count, bucketed by its high 32 bits.

    An anchor shared by several documents in the batch is also emitted once per document, to a salted
    bucket. Those entries still match each other, while a hot anchor's occurrences spread over all buckets.
    """
    for batch in split_batches(batches, 8 * MIB):
        ids = batch["id"].to_numpy()
        segments = _extract_segments(RaggedArray.of(batch["text"]), min_bytes)
        order = np.argsort(segments.anchor)
        anchors = segments.anchor[order]
        rows = segments.row[order]
        runs = run_offsets(anchors)
        shared_idx = np.flatnonzero(
            np.repeat(_has_multiple_ids(ids[rows], runs), np.diff(runs))
        )
        shared_idx = shared_idx[
            np.unique(
                _pack_row_anchor_keys(
                    rows[shared_idx], np.searchsorted(runs, shared_idx, "right")
                ),
                return_index=True,
            )[1]
        ]

        output_idx = np.concatenate([runs[:-1], shared_idx])
        counts = np.concatenate([np.diff(runs), np.zeros_like(shared_idx)])
        salt = (batch["text_hash"][0].as_py() ^ int(ids[0])) & _LOW_32_MASK
        bucket_ids = ((anchors[output_idx] >> 32) + salt * (counts == 0)) % buckets
        order = np.argsort(_pack_row_anchor_keys(bucket_ids, rows[output_idx]))
        output_idx = output_idx[order]
        block_offsets = run_offsets(bucket_ids[order])
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[block_offsets[:-1]]],
                "anchors": RaggedArray(
                    anchors[output_idx].astype(np.int32), block_offsets
                ).to_lists(),
                "ids": RaggedArray(ids[rows[output_idx]], block_offsets).to_lists(),
                "counts": RaggedArray(
                    counts[order].astype(np.int32), block_offsets
                ).to_lists(),
            }
        )


def _filter_shared_anchors(batches: Batches, crowd: int) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, ["bucket"]):
        for start, stop in pairwise(run_offsets(batch["bucket"].to_numpy())):
            anchors, ids, counts = (
                RaggedArray.of(batch[name][start:stop]).values
                for name in ("anchors", "ids", "counts")
            )
            order = np.argsort(anchors)
            runs = run_offsets(anchors[order])
            run_lengths = np.diff(runs)
            totals = np.add.reduceat(counts[order], runs[:-1], dtype=np.int64)
            keep_mask = _has_multiple_ids(ids[order], runs) | (totals > crowd)
            output_idx = order[np.repeat(keep_mask, run_lengths)]
            shared = {
                "id": ids[output_idx],
                "anchor": anchors[output_idx],
                "n": np.repeat(totals[keep_mask], run_lengths[keep_mask]),
            }
            yield pa.record_batch(shared).sort_by("id")


def _has_multiple_ids(ids: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Return whether each run contains more than one distinct id."""
    change_counts = np.concatenate([[0], np.cumsum(ids[1:] != ids[:-1])])
    return change_counts[runs[1:] - 1] > change_counts[runs[:-1]]


def _emit_segments(
    batches: Batches, min_bytes: int, crowded: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit the segments of shared anchors. Among duplicates within a batch, only the earliest includes its bytes."""
    for batch in split_batches(batches, MIB):
        texts = RaggedArray.of(batch["text"])
        shared = RaggedArray.of(batch["anchors"])
        ids = batch["id"].to_numpy()
        segments = _extract_segments(texts, min_bytes)
        is_shared = _isin_sorted(
            _pack_row_anchor_keys(segments.row, segments.anchor),
            np.sort(_pack_row_anchor_keys(shared.rows, shared.values)),
        )
        segments = _split_hot_segments(
            segments.pick(is_shared), texts, min_bytes, crowded
        )
        ranks = rank_suffixes(
            texts.values, segments.start, segments.length, segments.anchor
        )
        is_duplicate = ids[segments.row] > min_by_label(ranks, ids[segments.row])
        yield _build_duplicate_rows(batch, texts, segments.pick(is_duplicate))
        yield _build_candidate_rows(
            batch, texts, segments.pick(~is_duplicate), ranks[~is_duplicate]
        )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _split_hot_segments(
    segments: _Segments, texts: RaggedArray, min_bytes: int, crowded: np.ndarray
) -> _Segments:
    """Split segments with a hot anchor into one segment per window, keyed by the hash of the full window."""
    is_hot = _isin_sorted(segments.anchor.astype(np.int32), crowded)
    if not is_hot.any():
        return segments
    hot_segments = segments.pick(is_hot)
    window_counts = hot_segments.length - min_bytes + 1
    starts = concat_ranges(hot_segments.start, window_counts)
    anchors = mixed(PrefixHashes(texts.values).of(starts, min_bytes)).view(np.int64)
    windows = (
        np.repeat(hot_segments.row, window_counts),
        starts,
        np.full_like(starts, min_bytes),
        np.zeros_like(starts),
        anchors,
    )
    return _Segments(*map(np.concatenate, zip(segments.pick(~is_hot), windows)))


def _build_duplicate_rows(
    batch: pa.RecordBatch, texts: RaggedArray, segments: _Segments
) -> pa.RecordBatch:
    rows, starts, ends = _merge_spans(
        segments.row, segments.start, segments.start + segments.length
    )
    partition_keys = mixed(batch["id"].to_numpy()[rows] ^ starts).view(np.int64)
    spans = _Segments(rows, starts, ends - starts, np.zeros_like(rows), partition_keys)
    doc_offsets = RaggedArray(starts - texts.starts[rows], np.arange(len(rows) + 1))
    return _build_segment_rows(
        batch, spans, doc_offsets, pa.nulls(len(rows), pa.binary())
    )


def _build_candidate_rows(
    batch: pa.RecordBatch, texts: RaggedArray, segments: _Segments, ranks: np.ndarray
) -> pa.RecordBatch:
    group_keys = _pack_row_anchor_keys(segments.row, ranks)
    order = np.argsort(group_keys)
    segments = segments.pick(order)
    runs = run_offsets(group_keys[order])
    distinct = segments.pick(runs[:-1])
    segment_bytes = RaggedArray.by_lengths(
        texts.values[concat_ranges(distinct.start, distinct.length)], distinct.length
    )
    return _build_segment_rows(
        batch,
        distinct,
        RaggedArray(segments.start - texts.starts[segments.row], runs),
        segment_bytes.to_binary(),
    )


def _build_segment_rows(
    batch: pa.RecordBatch,
    segments: _Segments,
    places: RaggedArray,
    segment_bytes: pa.Array,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "anchor": segments.anchor,
            "id": batch["id"].take(segments.row),
            "text_hash": batch["text_hash"].take(segments.row),
            "starts": RaggedArray(
                places.values.astype(np.int32), places.offsets
            ).to_lists(),
            "length": segments.length.astype(np.int32),
            "lead": segments.lead.astype(np.int32),
            "bytes": segment_bytes,
        }
    )


def _emit_duplicate_spans(batches: Batches, min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Emit the duplicate spans of segments sorted by anchor and id.

    An anchor may continue into the next batch. Only the earliest copy of each of its segments is carried over.
    """
    carryover = []
    for batch in coalesce_batches(batches, _SEGMENTS_PER_SORT):
        duplicates = batch.filter(batch["bytes"].is_null())
        yield _build_span_rows(
            duplicates,
            np.zeros(len(duplicates), np.int64),
            duplicates["length"].to_numpy(),
        )

        segments = pa.concat_batches(
            [*carryover, batch.filter(batch["bytes"].is_valid())]
        )
        if len(segments):
            starts, ends, first_idx = _find_duplicate_ranges(segments, min_bytes)
            yield _build_span_rows(segments, starts, ends)
            anchors = segments["anchor"].to_numpy()
            carryover = [segments.take(first_idx[anchors[first_idx] == anchors[-1]])]


def _find_duplicate_ranges(
    segments: pa.RecordBatch, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end of each segment's duplicate range, and the row indices of first occurrences.

    All windows of a segment overlap, so its duplicate windows form a single span.
    """
    segment_bytes = RaggedArray.of(segments["bytes"])
    anchors, ids, anchor_offsets = (
        segments[name].to_numpy() for name in ("anchor", "id", "lead")
    )
    ranks = rank_suffixes(
        segment_bytes.values, segment_bytes.starts, segment_bytes.lengths, anchors
    )
    first_idx = np.unique(ranks, return_index=True)[1]

    # Identical segments have identical suffixes, so sort the remaining suffixes only once per distinct segment.
    group_sizes = np.diff(run_offsets(anchors[first_idx]))
    anchor_groups = np.repeat(np.arange(len(group_sizes)), group_sizes)
    window_counts = np.where(
        group_sizes[anchor_groups] > 1,
        segment_bytes.lengths[first_idx] - min_bytes + 1,
        0,
    )
    segment_idx = np.repeat(first_idx, window_counts)
    window_offsets = concat_ranges(0, window_counts)
    window_groups = (
        np.repeat(anchor_groups, window_counts) * min_bytes
        + anchor_offsets[segment_idx]
        - window_offsets
    )
    lengths = np.broadcast_to(min_bytes, len(segment_idx))
    window_ranks = rank_suffixes(
        segment_bytes.values,
        segment_bytes.starts[segment_idx] + window_offsets,
        lengths,
        window_groups,
    )
    is_duplicate_window = ids[segment_idx] > min_by_label(
        window_ranks, ids[segment_idx]
    )

    starts = np.full(len(first_idx), min_bytes)
    ends = np.zeros(len(first_idx), np.int64)
    np.minimum.at(
        starts,
        ranks[segment_idx[is_duplicate_window]],
        window_offsets[is_duplicate_window],
    )
    np.maximum.at(
        ends,
        ranks[segment_idx[is_duplicate_window]],
        window_offsets[is_duplicate_window] + min_bytes,
    )
    is_duplicate = ids > ids[first_idx[ranks]]
    return (
        np.where(is_duplicate, 0, starts[ranks]),
        np.where(is_duplicate, segment_bytes.lengths, ends[ranks]),
        first_idx,
    )


def _build_span_rows(
    segments: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    doc_offsets = RaggedArray.of(segments["starts"])
    has_span = (starts < ends)[doc_offsets.rows]
    rows = doc_offsets.rows[has_span]
    offsets = doc_offsets.values[has_span].astype(np.int64)
    doc_keys = {name: segments[name].take(rows) for name in ("id", "text_hash")}
    return pa.record_batch(
        {**doc_keys, "start": offsets + starts[rows], "end": offsets + ends[rows]}
    )


def _merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each row. Offsets are relative to the whole batch."""
    order = np.argsort(starts)
    rows = rows[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    runs = run_offsets(rows, np.cumsum(starts > np.roll(max_ends, 1)))
    return rows[runs[:-1]], starts[runs[:-1]], max_ends[runs[1:] - 1]


def _cut(column: pa.Array, spans: pa.Array, whole_characters: bool) -> pa.Array:
    texts = RaggedArray.of(column)
    rows = np.repeat(
        np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        texts.starts[rows] + field.to_numpy() for field in spans.flatten().flatten()
    )
    rows, starts, ends = _merge_spans(rows, starts, ends)
    if whole_characters:
        is_continuation = np.append(texts.values & 0xC0 == 0x80, False)
        is_continuation[texts.offsets] = False
        for _ in range(3):
            starts, ends = (
                starts + is_continuation[starts],
                ends - is_continuation[ends],
            )
        rows, starts, ends = (field[starts < ends] for field in (rows, starts, ends))

    keep_mask = np.ones(len(texts.values), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    kept_lengths = texts.lengths - np.bincount(rows, ends - starts, len(texts)).astype(
        np.int64
    )
    removed_spans = as_struct(
        start=starts - texts.starts[rows], end=ends - texts.starts[rows]
    )
    return as_struct(
        n_bytes=texts.lengths,
        removed=as_lists(
            removed_spans, np.searchsorted(rows, np.arange(len(texts) + 1))
        ),
        kept=RaggedArray.by_lengths(texts.values[keep_mask], kept_lengths).to_binary(),
    )
