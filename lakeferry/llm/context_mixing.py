"""A byte-level language model using online logistic context mixing.

Based on Mahoney, "Adaptive weighing of context models for lossless data compression", 2005, and its
logistic successors. Text is predicted one bit at a time:

1. For each order (context length in bytes), a hash table gives the log-odds of the next bit.
2. A mixer computes their weighted sum. A gate selects the weight set based on which orders have seen their context.
3. An adaptive probability map calibrates the sum based on how reliable sums of that magnitude have been.

The tables are built from counts over the full training corpus. The weights and the map are learned online within each
text, using only bits already predicted, so a score is a true code length, independent of other scored texts.

Each table entry covers the four bits of a nibble. Its key is a leading 1 bit followed by the context bytes
and, for a low nibble, the high nibble.

No training context is pruned. Common contexts are sent to every task, which removes the hot keys from
the join that looks up each text's rare contexts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from math import log

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    shiftright,
    struct,
)

from lakeferry.llm.batches import MIB, Batches, split_batches, sliced_udf
from lakeferry.llm.frames import (
    document_key,
    most_frequent,
    alias_columns,
    private,
    checkpoint_and_cleanup,
    text_bytes,
    with_struct_fields,
    left_join_as_struct,
)
from lakeferry.llm.hashing import GOLDEN_RATIO_64
from lakeferry.llm.ragged import RaggedArray, as_struct, concat_ranges, run_offsets

MAX_ORDER = 5

# Each hash slot packs a common context's key into the high bits and its entry index into the low bits.
_ENTRY_BITS = 18
MAX_COMMON_CONTEXTS = (1 << _ENTRY_BITS) - 1

# This byte never occurs in UTF-8. It pads the context at the start of a text and is predicted as the end marker.
_BOUNDARY = b"\xff"
_PADDING_BYTES = 7

_COUNT_PRIOR = 0.2
_STEPS_PER_NAT = 12

# The bits of a nibble form a path through a binary tree with this many internal nodes.
_NIBBLE_TREE_NODES = 15

# Weights are updated after each block of a text, and `_LANES` texts are processed in lockstep.
_BLOCK_BYTES = 256
_LANES = 48
_MAP_BINS = 8
_MIXER_RATE = 0.06
_MAP_RATE = 0.02
_DAMPING = 100.0

# Windows are deduplicated across this many blocks, so most are looked up only once.
_LOOKUP_BLOCKS = 256
_LOOKUP_SLOTS = 1 << 20


@dataclass(frozen=True)
class ContextModel:
    """Context lookup tables. `odds[16 * entry + nibble]` packs the log-odds of each of the nibble's bits into four bytes.

    Contexts without a hash slot are stored in the sorted `overflow_keys`, and unknown contexts map to the entry
    `empty`. `rare` is a DataFrame with the `key` and `forks` of every context not stored in these arrays.
    """

    orders: tuple[int, ...]
    slots: np.ndarray
    odds: np.ndarray
    empty: int
    overflow_keys: np.ndarray
    overflow_entries: np.ndarray
    rare: DataFrame | None

    @classmethod
    def build(
        cls, orders: tuple[int, ...], common: pa.Table, rare: DataFrame
    ) -> ContextModel:
        """Build the lookup tables. On a hash collision, the most frequent context gets the slot and the rest overflow."""
        keys = common["key"].to_numpy().view(np.uint64)
        odds = np.append(
            _nibble_log_odds(common["forks"].combine_chunks()), np.zeros(16, np.uint32)
        )

        slots = np.zeros(4 << len(keys).bit_length(), np.uint64)
        by_count = np.lexsort((keys, -common["n"].to_numpy()))
        occupied_slots, first_indices = np.unique(
            _hash_to_slots(keys[by_count], len(slots)), return_index=True
        )
        slots[occupied_slots] = keys[by_count[first_indices]] << np.uint64(
            _ENTRY_BITS
        ) | by_count[first_indices].view(np.uint64)

        collisions = np.delete(by_count, first_indices)
        collisions = collisions[np.argsort(keys[collisions])]
        # Append a sentinel larger than any real key so binary search results stay in bounds.
        overflow = np.append(keys[collisions], ~np.uint64(0)), np.append(
            collisions, len(keys)
        )
        return cls(orders, slots, odds, len(keys), *overflow, rare)

    def including(self, contexts: pa.StructArray) -> ContextModel:
        """Return a copy of the model with these rows of `rare` added to its arrays. Duplicate rows are allowed."""
        new_keys, first_indices = np.unique(
            contexts.field("key").to_numpy().view(np.uint64), return_index=True
        )
        keys = np.append(self.overflow_keys, new_keys)
        entries = np.append(
            self.overflow_entries, len(self.odds) // 16 + np.arange(len(new_keys))
        )
        odds = np.append(
            self.odds, _nibble_log_odds(contexts.field("forks").take(first_indices))
        )
        by_key = np.argsort(keys, kind="stable")
        return replace(
            self,
            odds=odds,
            overflow_keys=keys[by_key],
            overflow_entries=entries[by_key],
        )

    def entries(self, keys: np.ndarray) -> np.ndarray:
        candidates = self.slots.take(
            _hash_to_slots(keys, len(self.slots))
        ) ^ keys << np.uint64(_ENTRY_BITS)
        entries = np.minimum(candidates, np.uint64(self.empty)).view(np.int64)
        misses = np.flatnonzero(entries == self.empty)
        missed_keys = keys[misses]
        positions = self.overflow_keys.searchsorted(missed_keys)
        entries[misses] = np.where(
            self.overflow_keys[positions] == missed_keys,
            self.overflow_entries[positions],
            self.empty,
        )
        return entries

    def predictions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the quantized log-odds by order and bit, and the two nibble gates, for each window's last byte."""
        nibbles = np.concatenate([windows >> np.uint64(4), windows]).view(np.int64) & 15
        odds = np.empty((len(windows), len(self.orders), 2), np.uint32)
        gates = np.zeros(len(nibbles), np.uint8)
        for order_index, keys in enumerate(_context_keys(windows, self.orders)):
            entries = self.entries(keys.ravel())
            gates += (entries != self.empty).view(np.uint8) * np.uint8(1 << order_index)
            odds[:, order_index, 0], odds[:, order_index, 1] = self.odds.take(
                entries << 4 | nibbles
            ).reshape(2, -1)
        return odds.view(np.int8), np.column_stack(tuple(gates.reshape(2, -1)))


def train_context_model(
    training_docs: DataFrame,
    orders: Sequence[int] = (1, 2, 3, 4),
    *,
    max_common_contexts: int = MAX_COMMON_CONTEXTS,
    text_column: str = "text",
) -> ContextModel:
    """Train a model by counting the nibbles that follow each context in the training texts.

    The model retains every context, even those seen once. Up to `max_common_contexts` are looked up locally in each
    task, using at most about 25 MB, and the rest stay in a checkpointed table; this limit does not affect scores. Null
    text is treated as empty, and duplicate rows are all counted. With no training rows, every bit has probability 0.5.
    """
    if not 0 <= max_common_contexts <= MAX_COMMON_CONTEXTS:
        raise ValueError(
            f"max_common_contexts must lie between 0 and {MAX_COMMON_CONTEXTS}"
        )
    orders = tuple(sorted(set(orders)))
    if not orders or orders[0] < 0 or orders[-1] > MAX_ORDER:
        raise ValueError(f"orders must lie between 0 and {MAX_ORDER}")
    padded_docs = training_docs.select(_add_boundary_markers(text_column).alias("text"))
    partial_counts = padded_docs.mapInArrow(
        partial(_count_windows, width=orders[-1] + 1), "window bigint, n bigint"
    )
    window_counts = partial_counts.groupBy("window").agg(F.sum("n").alias("n"))

    # An event is a context key followed by the next nibble.
    prefixed_windows = [
        f"(window & {(1 << 8 * order + 8) - 1} | {1 << 8 * order + 8})"
        for order in orders
    ]
    events_sql = ", ".join(
        f"shiftright({event}, 4), {event}" for event in prefixed_windows
    )
    contexts = checkpoint_and_cleanup(
        window_counts.selectExpr("n", f"explode(array({events_sql})) AS event")
        .groupBy(shiftright("event", 4).alias("key"))
        .agg(
            F.sum("n").alias("n"),
            array(
                *(
                    expr(f"float(sum(if(event & 15 = {nibble}, n, 0)))")
                    for nibble in range(16)
                )
            ).alias("counts"),
        )
        .select(
            "key", "n", sliced_udf(_node_log_odds, "binary")("counts").alias("forks")
        )
    )
    common = most_frequent(contexts, max_common_contexts).toArrow()
    rare = (
        contexts.filter(col("n") < int(common["n"].to_numpy().min()))
        if len(common)
        else contexts
    )
    return ContextModel.build(orders, common, rare.drop("n"))


def score_texts(
    docs: DataFrame,
    model: ContextModel,
    text_column: str = "text",
    *,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add `score`, the log10 probability of the text, and `bits_per_byte`. Both include a one-byte end marker.

    Each text is shuffled once, to join it with its rare contexts. Null text is treated as empty, so only the end marker
    is scored. Identical texts get identical scores. Null or duplicate ids are allowed. Empty input returns no rows.
    """
    common_model = replace(model, rare=None)
    doc_key = document_key(id_column, text_column)
    padded_text = _add_boundary_markers(text_column)
    rare_keys_udf = sliced_udf(
        partial(_rare_context_keys, model=common_model), "array<bigint>"
    )
    rare_keys = docs.select(
        *alias_columns(doc_key), rare_keys_udf(padded_text).alias("keys")
    ).dropDuplicates(list(doc_key))
    rare_contexts = (
        checkpoint_and_cleanup(
            rare_keys.select(*doc_key, explode("keys").alias("key")).join(
                model.rare, "key"
            )
        )
        .repartition(*doc_key)
        .groupBy(*doc_key)
        .agg(collect_list(struct("key", "forks")).alias("contexts"))
    )

    def score_batch(column: pa.Array, contexts: pa.Array) -> pa.Array:
        texts = RaggedArray.of(column)
        nats = _code_lengths(texts, common_model.including(contexts.flatten()))
        return as_struct(
            score=-nats / log(10),
            bits_per_byte=nats / log(2) / (texts.lengths - _PADDING_BYTES),
        )

    rare_column = private("rare")
    scores = sliced_udf(score_batch, "score double, bits_per_byte double", 8 * MIB)(
        padded_text, col(rare_column)["contexts"]
    )
    return with_struct_fields(
        left_join_as_struct(docs, doc_key, rare_contexts, rare_column), scores
    ).drop(rare_column)


class _Mixer:
    """Gated mixer weights and adaptive probability maps for a batch of texts, one per lane, trained with AdaGrad."""

    def __init__(self, initial_weights: np.ndarray, num_lanes: int):
        self.weights = initial_weights[:, None].repeat(num_lanes, axis=1)
        self.gains = np.ones((num_lanes, _MAP_BINS), np.float32)
        self.weight_energy, self.gain_energy = np.full_like(
            self.weights, _DAMPING
        ), np.full_like(self.gains, _DAMPING)

    def code(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """Compute one block's code length in nats for each active (trailing) lane, then update the parameters.

        `inputs` is indexed by order, lane and bit, and is modified in place; `gates` is indexed by lane and nibble.
        Inputs are signed so that positive values favour the observed bit. The mixer and map are odd functions,
        so this is equivalent to predicting a 1 and then observing the bit.
        """
        num_orders, num_lanes, _ = inputs.shape
        weights = self.weights[:, -num_lanes:]
        gains = self.gains[-num_lanes:]

        # Most nibbles use the last gate, where every order has seen its context. Mix the fallback cases separately.
        fallback_indices = np.flatnonzero(gates != weights.shape[2] - 1)
        weight_indices = fallback_indices // gates.shape[1] * weights.shape[
            2
        ] + gates.take(fallback_indices)
        by_nibble = inputs.reshape(num_orders, -1, 4)
        fallback_inputs = by_nibble.take(fallback_indices, axis=1)
        by_nibble[:, fallback_indices] = 0
        logits = np.einsum("olb,ol->lb", inputs, weights[:, :, -1])
        logits.reshape(-1, 4)[fallback_indices] = (
            fallback_inputs
            * weights.reshape(num_orders, -1, 1).take(weight_indices, axis=1)
        ).sum(axis=0)

        bins = np.abs(logits).clip(0, _MAP_BINS - 1).astype(np.int32)
        bins += np.arange(0, gains.size, _MAP_BINS, dtype=np.int32)[:, None]
        bins = bins.astype(np.intp)
        inverse_odds = (-gains).take(bins, mode="wrap")
        inverse_odds *= logits
        np.exp(inverse_odds.clip(-np.inf, 60, out=inverse_odds), out=inverse_odds)
        inverse_probs = 1 + inverse_odds
        errors = np.divide(inverse_odds, inverse_probs, out=inverse_odds)

        fallback_grads = np.einsum(
            "onb,nb->on",
            fallback_inputs,
            errors.reshape(-1, 4).take(fallback_indices, axis=0),
        )
        grads = np.array(
            [
                np.bincount(weight_indices, grad, weights[0].size)
                for grad in fallback_grads
            ],
            float,
        ).reshape(weights.shape)
        grads[:, :, -1] = np.vecdot(inputs, errors)
        _adagrad_update(weights, self.weight_energy[:, -num_lanes:], grads, _MIXER_RATE)
        logits *= errors
        grads = np.bincount(bins.ravel(), logits.ravel(), gains.size).reshape(
            gains.shape
        )
        _adagrad_update(gains, self.gain_energy[-num_lanes:], grads, _MAP_RATE)
        # Take one logarithm per eight bits; the product of eight inverse probabilities still fits in a double.
        return np.log(
            inverse_probs.reshape(num_lanes, 8, -1).astype(float).prod(axis=1)
        ).sum(axis=1)


def _adagrad_update(
    params: np.ndarray,
    sum_squared_grads: np.ndarray,
    grads: np.ndarray,
    learning_rate: float,
) -> None:
    sum_squared_grads += grads**2
    params += learning_rate * grads / np.sqrt(sum_squared_grads)


def _initial_weights(num_orders: int) -> np.ndarray:
    """Return weights indexed by order and gate. Weights of known contexts sum to one and triple with each order."""
    is_known = (np.arange(1 << num_orders) >> np.arange(num_orders)[:, None]) & 1
    raw_weights = is_known * 3.0 ** np.arange(num_orders)[:, None]
    return (raw_weights / np.maximum(raw_weights.sum(axis=0), 1)).astype(np.float32)


def _code_lengths(texts: RaggedArray, model: ContextModel) -> np.ndarray:
    num_orders = len(model.orders)
    weights = _initial_weights(num_orders)
    nats = np.zeros(len(texts))
    for blocks in batched(_iter_blocks(texts, model.orders[-1] + 1), _LOOKUP_BLOCKS):
        deduped_windows, indices_by_block = _partially_deduplicate_windows(
            [windows for *_, windows in blocks]
        )
        log_odds, gates = model.predictions(deduped_windows)
        for (rows, offset, sizes, _), indices in zip(
            blocks, indices_by_block, strict=True
        ):
            if not offset:
                mixer = _Mixer(weights, len(rows))
            # Transpose each byte's eight quantized log-odds as a single uint64.
            by_order = (
                log_odds.take(indices, axis=0)
                .view(np.uint64)
                .reshape(-1, num_orders)
                .T.copy()
            )
            inputs = (
                by_order.view(np.int8)
                .astype(np.float32)
                .reshape(num_orders, len(rows), -1)
            )
            inputs *= np.float32(1 / _STEPS_PER_NAT)
            block_gates = gates.take(indices, axis=0).reshape(len(rows), -1)
            # Zero the inputs past the end of a text, so padding has no gradient and a constant cost per bit.
            for lane in np.flatnonzero(sizes < _BLOCK_BYTES):
                (
                    inputs[:, lane, 8 * sizes[lane] :],
                    block_gates[lane, 2 * sizes[lane] :],
                ) = (0, (1 << num_orders) - 1)
            nats[rows] += mixer.code(inputs, block_gates) - 8 * (
                _BLOCK_BYTES - sizes
            ) * log(2)
    return nats


def _partially_deduplicate_windows(
    blocks: list[np.ndarray],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a partially deduplicated array of all the blocks' windows, and each block's indices into it.

    Only one window per hash slot is deduplicated; windows that collide with it are included once per occurrence.
    """
    hash_table = np.zeros(_LOOKUP_SLOTS, np.uint64)
    indices_by_block = [_hash_to_slots(windows, _LOOKUP_SLOTS) for windows in blocks]
    for windows, indices in zip(blocks, indices_by_block, strict=True):
        hash_table[indices] = windows
    # Always include slot 0: window 0 hashes to it and is indistinguishable from an empty slot.
    occupied_slots = np.append(0, np.flatnonzero(hash_table[1:] != 0) + 1)
    slot_to_index = np.zeros(_LOOKUP_SLOTS, np.int32)
    slot_to_index[occupied_slots] = np.arange(len(occupied_slots))
    window_chunks = [hash_table[occupied_slots]]
    count = len(occupied_slots)
    for windows, indices in zip(blocks, indices_by_block, strict=True):
        indices[:] = slot_to_index.take(indices)
        collisions = np.flatnonzero(window_chunks[0].take(indices) != windows)
        indices[collisions] = np.arange(count, count := count + len(collisions))
        window_chunks.append(windows[collisions])
    return np.concatenate(window_chunks), indices_by_block


def _iter_blocks(
    texts: RaggedArray, width: int
) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """Batch texts by length and yield (active rows, byte offset, valid sizes, windows) for each block.

    Every row has a full block of windows, but only those within its size are valid.
    """
    padded = np.append(texts.values, np.zeros(_BLOCK_BYTES, np.uint8))
    windows = sliding_window_view(
        _byte_windows(RaggedArray(padded, texts.offsets)), _BLOCK_BYTES
    )
    lengths = texts.lengths - _PADDING_BYTES
    by_length = np.argsort(lengths)
    mask = np.uint64((1 << 8 * width) - 1)
    for batch_start in range(0, len(texts), _LANES):
        rows = by_length[batch_start : batch_start + _LANES]
        for offset in range(0, lengths[rows[-1]], _BLOCK_BYTES):
            rows = rows[lengths[rows] > offset]
            sizes = np.minimum(lengths[rows] - offset, _BLOCK_BYTES)
            yield rows, offset, sizes, (
                windows[texts.starts[rows] + offset] & mask
            ).ravel()


def _add_boundary_markers(text_column: str) -> Column:
    return concat(
        lit(_BOUNDARY * _PADDING_BYTES), text_bytes(text_column), lit(_BOUNDARY)
    )


def _byte_windows(texts: RaggedArray) -> np.ndarray:
    """Return a view of every sliding eight-byte window as a big-endian uint64."""
    return np.ndarray(
        len(texts.values) - _PADDING_BYTES, ">u8", texts.values, strides=1
    )


def _context_keys(windows: np.ndarray, orders: Sequence[int]) -> Iterator[np.ndarray]:
    """Yield, per order, the context keys for each window's last byte: one row for the high nibble, one for the low."""
    contexts = windows >> np.array([[8], [4]], np.uint64)
    for order in orders:
        leading_bit = np.array([[1 << 8 * order], [1 << 8 * order + 4]], np.uint64)
        yield contexts & (leading_bit - np.uint64(1)) | leading_bit


def _rare_context_keys(column: pa.Array, model: ContextModel) -> pa.Array:
    """Return each text's distinct context keys that are not among the common contexts."""
    texts = RaggedArray.of(column)
    windows = _byte_windows(texts).astype(np.uint64)
    # A sub-context is at least as frequent as the full context, so if the longest is common, all of them are.
    _, longest_keys = next(_context_keys(windows, model.orders[-1:]))
    positions = np.flatnonzero(model.entries(longest_keys) == model.empty)
    rows = np.searchsorted(texts.ends, positions, "right")
    in_bounds = positions + _PADDING_BYTES < texts.ends[rows]

    keys = np.concatenate(
        list(_context_keys(windows[positions[in_bounds]], model.orders))
    ).ravel()
    is_missing = model.entries(keys) == model.empty
    keys = keys[is_missing].view(np.int64)
    rows = np.tile(rows[in_bounds], 2 * len(model.orders))[is_missing]
    sort_indices = np.lexsort((keys, rows))
    unique_indices = sort_indices[
        run_offsets(rows[sort_indices], keys[sort_indices])[:-1]
    ]
    return RaggedArray.by_lengths(
        keys[unique_indices], np.bincount(rows[unique_indices], minlength=len(texts))
    ).to_lists()


def _node_log_odds(column: pa.Array) -> pa.Array:
    """Convert each context's sixteen nibble counts to one byte per tree node: the quantized log-odds of a 0 bit."""
    counts = RaggedArray.of(column).values
    branch_counts = np.concatenate(
        [counts.reshape(-1, 1 << bit, 2, 8 >> bit).sum(axis=3) for bit in range(4)],
        axis=1,
    )
    log_counts = np.log(branch_counts + np.float32(_COUNT_PRIOR))
    log_odds = (
        np.rint((log_counts[:, :, 0] - log_counts[:, :, 1]) * _STEPS_PER_NAT)
        .clip(-127, 127)
        .astype(np.int8)
    )
    return RaggedArray.by_lengths(
        log_odds.ravel(), np.full(len(log_odds), _NIBBLE_TREE_NODES)
    ).to_binary()


def _nibble_log_odds(node_odds: pa.Array) -> np.ndarray:
    """Convert per-node log-odds to the packed per-nibble layout of `ContextModel.odds`."""
    nibbles, bits = np.ogrid[:16, :4]
    path_nodes = (1 << bits) - 1 + (nibbles >> 4 - bits)
    odds = (
        RaggedArray.of(node_odds)
        .values.view(np.int8)
        .reshape(-1, _NIBBLE_TREE_NODES)
        .take(path_nodes, axis=1)
    )
    odds *= (1 - 2 * (nibbles >> 3 - bits & 1)).astype(np.int8)
    return odds.ravel().view(np.uint32)


def _hash_to_slots(keys: np.ndarray, size: int) -> np.ndarray:
    return (
        keys * np.uint64(GOLDEN_RATIO_64) >> np.uint64(65 - size.bit_length())
    ).view(np.int64)


def _count_windows(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 4 * MIB):
        texts = RaggedArray.of(batch["text"])
        windows = (_byte_windows(texts) & np.uint64((1 << 8 * width) - 1)).view(
            np.int64
        )
        # Exclude windows that end in a text's leading padding, which is never predicted.
        windows[(texts.starts[1:, None] - 1 - np.arange(_PADDING_BYTES)).ravel()] = -1
        unique_windows, counts = np.unique(windows, return_counts=True)
        yield pa.record_batch({"window": unique_windows, "n": counts}).filter(
            unique_windows >= 0
        )
