"""Word tokenization, n-gram hashing and corpus-level word counts."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from lakeferry.llm.batches import MIB, Batches, split_batches
from lakeferry.llm.frames import most_frequent, text_bytes
from lakeferry.llm.hashing import PrefixHashes, mixed
from lakeferry.llm.ragged import RaggedArray

# Maximum length of a common word. This bounds the byte size of the lookup table sent to every task.
COMMON_WORD_BYTES = 64

# Arrow rebuilds its hash table for every count or lookup, so use large batches to amortize the cost.
LOOKUP_BYTES = 4 * MIB


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for each byte that matches a regex character class."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def translate_bytes(values: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(values.tobytes().translate(table), np.uint8)


def in_class(values: np.ndarray, table: bytes) -> np.ndarray:
    return translate_bytes(values, table).view(bool)


def ascii_lowercase(texts: RaggedArray) -> RaggedArray:
    """Lowercase the ASCII letters in each text."""
    return RaggedArray(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )


@dataclass(frozen=True)
class Words:
    """Tokenized texts. `spellings` has one row per word; text i spans rows `offsets[i]` to `offsets[i + 1]`."""

    spellings: RaggedArray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hasher(self) -> PrefixHashes:
        """Return prefix hashes for hashing word n-grams."""
        tokens = self.spellings
        hashes = PrefixHashes(tokens.values).of(tokens.starts, tokens.lengths)
        return PrefixHashes(mixed(hashes + tokens.lengths.view(np.uint64)))


def split_words(
    texts: RaggedArray, word_class: bytes = NOT_SPACE, breaks: np.ndarray | None = None
) -> Words:
    """Tokenize texts into runs of bytes in `word_class`, also splitting before each position in `breaks`."""
    in_word = in_class(texts.values, word_class)
    is_boundary = np.ones(len(in_word) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[texts.offsets] = True
    if breaks is not None:
        is_boundary[breaks] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word)
    return Words(
        RaggedArray.by_lengths(texts.values[in_word], ends + 1 - starts),
        np.searchsorted(starts, texts.offsets),
    )


def lower_case_words(texts: RaggedArray) -> Words:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    return split_words(ascii_lowercase(texts))


def count_words(
    docs: DataFrame, text_column: str, tokenize: Callable[[RaggedArray], Words]
) -> DataFrame:
    """Return each distinct `word` with its count `n`. Counts are pre-aggregated within tasks to avoid hot keys."""

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, LOOKUP_BYTES):
            counts = pc.value_counts(
                tokenize(RaggedArray.of(batch["text"])).spellings.to_binary()
            )
            yield pa.record_batch(counts.flatten(), names=["word", "n"])

    partial_counts = docs.select(text_bytes(text_column).alias("text")).mapInArrow(
        count_partition, "word binary, n bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def collect_common_words(table: DataFrame, limit: int) -> pa.Table:
    """Collect the rows of up to `limit` frequent, short words so that tasks can look them up without a shuffle."""
    return (
        most_frequent(table.filter(length("word") <= COMMON_WORD_BYTES), limit)
        .toArrow()
        .combine_chunks()
    )


def lookup_word_indices(
    words: pa.Array, vocab: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each word in `vocab`, or -1 if it is not found."""
    return pc.index_in(words, value_set=vocab).fill_null(-1).to_numpy()
