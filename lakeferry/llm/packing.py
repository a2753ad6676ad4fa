"""Pack documents into fixed-length training sequences with balanced compute cost.

Attention does not cross document boundaries, so a sequence of one long document costs more than one of many
short documents, and each training step waits for its most expensive sequence. Documents are therefore
processed longest first, and each is greedily assigned to the lowest-cost sequence with enough capacity left.

This algorithm is sequential, so documents are hash-partitioned into pools of a few megabytes, and each pool
is packed independently. This also mixes the sources and makes the result independent of input partitioning.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from lakeferry.llm.batches import MIB, Batches
from lakeferry.llm.frames import text_bytes, total_bytes
from lakeferry.llm.ragged import RaggedArray, concat_ranges
from lakeferry.llm.tokenizer import CachingEncoder, Vocabulary

_PIECE_COLUMNS = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, cost double"


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def estimate_attention_cost(
    length: int | np.ndarray, hidden_size: int
) -> float | np.ndarray:
    """Estimate a layer's FLOPs (24 h^2 n dense plus 4 h n^2 attention), in units of one token's dense FLOPs."""
    return length + length * length / (6 * hidden_size)


def plan_pieces(lengths: Sequence[int], capacity: int, hidden_size: int) -> list[Piece]:
    """Assign documents to the minimum number of sequences that can hold them all.

    A document that fits in no sequence is split: it fills the one with the most free space, and the
    remainder is requeued by its length.
    """
    queue = sorted(
        (-length, document, 0) for document, length in enumerate(lengths) if length
    )
    # Lengths never increase, so a sequence with enough free space stays eligible until it is assigned a piece.
    eligible_heap: list[tuple[float, int, int]] = []
    pending_heap = [
        (0, sequence, 0.0) for sequence in range(ceil(sum(lengths) / capacity))
    ]
    pieces = []
    while queue:
        neg_length, document, start = heapq.heappop(queue)
        while pending_heap and (
            not eligible_heap or pending_heap[0][0] - neg_length <= capacity
        ):
            used, sequence, cost = heapq.heappop(pending_heap)
            heapq.heappush(eligible_heap, (cost, sequence, used))
        cost, sequence, used = heapq.heappop(eligible_heap)
        length = min(-neg_length, capacity - used)
        pieces.append(Piece(document, start, length, sequence, used))
        heapq.heappush(
            pending_heap,
            (
                used + length,
                sequence,
                cost + estimate_attention_cost(length, hidden_size),
            ),
        )
        if length < -neg_length:
            heapq.heappush(queue, (neg_length + length, document, start + length))
    return pieces


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    *,
    end_id: int = 1,
    hidden_size: int = 1024,
    pool_bytes: int = 2 * MIB,
    task_bytes: int = 32 * MIB,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and pack the tokens as pieces into sequences of `capacity` tokens.

    Returns one row per piece: the document id, `start` and `length` within the document's `doc_tokens` tokens,
    `sequence_id`, the `offset` in that sequence, the piece's `cost`, and its token `ids` as little-endian
    uint32 values. Each pool needs less than one sequence of padding. Sequence ids are unique but not consecutive.
    Each task processes about `task_bytes` of pools regardless of corpus size; this does not affect results.

    Null text is treated as empty and yields only `end_id`. Every row is packed, including duplicates and rows with
    null ids. Length ties are broken by id, then text. Other columns are ignored. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")

    def pack_pools(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder, sequence_counts = None, Counter()
        for pool, ids, texts in _iter_pool_chunks(batches, 2 * pool_bytes):
            encoder = encoder or CachingEncoder(vocabulary)
            encoded = encoder.encode(RaggedArray.of(texts))
            tokens = RaggedArray.by_lengths(
                np.insert(encoded.values, encoded.ends, end_id).astype("<u4"),
                encoded.lengths + 1,
            )
            plan = np.array(plan_pieces(tokens.lengths.tolist(), capacity, hidden_size))
            document, start, length, sequence, offset = plan[
                np.lexsort((plan[:, 4], plan[:, 3]))
            ].T
            piece_tokens = RaggedArray.by_lengths(
                tokens.values[concat_ranges(tokens.starts[document] + start, length)],
                length,
            )
            yield pa.record_batch(
                {
                    "id": ids.take(document),
                    "start": start,
                    "length": length,
                    "doc_tokens": tokens.lengths[document],
                    "sequence_id": (pool << 32) + sequence_counts[pool] + sequence,
                    "offset": offset,
                    "cost": estimate_attention_cost(length, hidden_size),
                    "ids": piece_tokens.to_binary(),
                }
            )
            sequence_counts[pool] += sequence.max() + 1

    corpus_bytes = total_bytes(docs, text_column)
    num_pools = max(1, ceil(corpus_bytes / pool_bytes))
    num_partitions = min(
        num_pools,
        max(
            ceil(corpus_bytes / task_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        ),
    )
    corpus_df = docs.select(
        col(id_column).alias("id"), text_bytes(text_column).alias("text")
    )
    pooled_df = corpus_df.withColumn(
        "pool", pmod(xxhash64("id", "text"), lit(num_pools))
    )
    schema = f"id {corpus_df.schema['id'].dataType.simpleString()}, {_PIECE_COLUMNS}, ids binary"
    partitioned_df = pooled_df.repartition(num_partitions, "pool").sortWithinPartitions(
        "pool", "id", "text"
    )
    return partitioned_df.mapInArrow(pack_pools, schema).withColumnRenamed(
        "id", id_column
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ordered piece `lengths`, total `cost`, and `ids` in the pieces' format.

    A sequence is padded to `capacity`, unless its length is a power of two.
    """
    parts = array_sort(collect_list(struct("offset", "length", "ids"))).alias("parts")
    sequences_df = pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("used"), F.sum("cost").alias("cost")
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded_length = (
        when(bit_count("used") == 1, col("used")).otherwise(capacity).cast("int")
    )
    padded_ids = rpad(token_ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little")))
    return sequences_df.select(
        "sequence_id",
        col("parts.length").alias("lengths"),
        "cost",
        padded_ids.alias("ids"),
    )


def _iter_pool_chunks(
    batches: Batches, max_bytes: int
) -> Iterator[tuple[int, pa.Array, pa.Array]]:
    """Yield (pool, ids, texts) per pool, splitting pools skewed by duplicate rows into chunks of about `max_bytes`."""
    current_pool = None
    chunk_bytes = 0
    ids = []
    texts = []
    for batch in batches:
        for pool, doc_id, text in zip(
            batch["pool"].to_pylist(), batch["id"], batch["text"].to_pylist()
        ):
            if ids and (pool != current_pool or chunk_bytes > max_bytes):
                yield current_pool, pa.array(ids), pa.array(texts)
                chunk_bytes, ids, texts = 0, [], []
            current_pool = pool
            chunk_bytes = chunk_bytes + max(len(text), 16)
            ids.append(doc_id)
            texts.append(text)
    if ids:
        yield current_pool, pa.array(ids), pa.array(texts)
