"""Word-by-word tokenization using a BPE vocabulary with end-of-word markers.

This kind of tokenizer drops whitespace and never merges across it, so a text's token ids are the
concatenation of its words' ids, and each distinct word only needs to be encoded once.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lakeferry.llm.ragged import RaggedArray
from lakeferry.llm.words import (
    Words,
    byte_class,
    in_class,
    lookup_word_indices,
    split_words,
)

DEFAULT_FILE = "word_bpe_49k.json"

_ALPHANUMERIC = byte_class(rb"[0-9A-Za-z]")
_CAPITALS = byte_class(rb"[A-Z]")
_PUNCTUATION = byte_class(rb"[.,;:!?]")
_WORDS_PER_BATCH = 2000

# A compatible tokenizer must produce the same ids whether it encodes this text whole or word by word.
_PROBE_TEXT = "Two  words,\tthen 42.\nIt's UPPER; déjà vu?! (Really)"


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a `tokenizers` JSON file, serialized with the tasks so that executors don't need the file."""

    definition: str

    @classmethod
    def from_file(cls, path: str | None = None) -> Vocabulary:
        """Load and validate the vocabulary at `path`, which defaults to `DEFAULT_FILE` under $TOKENIZER_DIR."""
        vocabulary = cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
                encoding="utf-8"
            )
        )
        encoder = CachingEncoder(vocabulary)
        probe_ids = encoder.encode(
            RaggedArray.of(pa.array([_PROBE_TEXT]))
        ).values.tolist()
        if (
            probe_ids
            != encoder.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                "the tokenizer must ignore case and white space, and encode each word on its own"
            )
        return vocabulary

    def load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def split_for_encoding(texts: RaggedArray) -> Words:
    """Split texts on whitespace, normalizing 'Word', 'word,' and 'word' to one word where token ids are unaffected.

    Punctuation is split off only after an ASCII letter or digit. Only a word's first letter is lowercased, to
    avoid creating special tokens, and never before a non-ASCII byte, to avoid changing how accents compose.
    """
    punctuation_idx = np.flatnonzero(in_class(texts.values, _PUNCTUATION))
    words = split_words(
        texts,
        breaks=punctuation_idx[
            in_class(texts.values[punctuation_idx - 1], _ALPHANUMERIC)
        ],
    )
    word_bytes = words.spellings.values
    starts = words.spellings.starts
    before_ascii = (words.spellings.lengths == 1) | (
        word_bytes.take(starts + 1, mode="clip") < 0x80
    )
    word_bytes[starts[in_class(word_bytes[starts], _CAPITALS) & before_ascii]] |= 0x20
    return words


def encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return the list of token ids for each word."""
    word_list = words.to_pylist()
    ids: list[list[int]] = []
    slow_path_idx = []
    tokenize = tokenizer.model.tokenize
    for i, word in enumerate(word_list):
        # Fast path: lowercase ASCII words need no normalization or pre-tokenization, which dominate the runtime.
        if word.isalpha() and word.islower():
            ids.append([token.id for token in tokenize(word.decode())])
        else:
            ids.append([])
            slow_path_idx.append(i)
    for start in range(0, len(slow_path_idx), _WORDS_PER_BATCH):
        indices = slow_path_idx[start : start + _WORDS_PER_BATCH]
        texts = [word_list[i].decode(errors="replace") for i in indices]
        encoding = tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        for token_id, word in zip(encoding.ids, encoding.word_ids):
            ids[indices[word]].append(token_id)
    return pa.array(ids, pa.list_(pa.int32()))


def concat_token_ids(ids_by_word: pa.Array, word_idx: RaggedArray) -> RaggedArray:
    """Concatenate the token ids of each row's words, given rows of indices into `ids_by_word`."""
    ids = RaggedArray.of(ids_by_word.take(word_idx.values))
    return RaggedArray(ids.values, ids.offsets[word_idx.offsets])


class CachingEncoder:
    """Encodes whole texts within one task, caching the token ids of up to `max_words` words."""

    def __init__(self, vocabulary: Vocabulary, max_words: int = 500_000):
        self.tokenizer = vocabulary.load()
        self._max_words = max_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: RaggedArray) -> RaggedArray:
        words = split_for_encoding(texts)
        dict_encoded = pc.dictionary_encode(words.spellings.to_binary())
        cache_idx = lookup_word_indices(dict_encoded.dictionary, self._words).copy()
        uncached_words = dict_encoded.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        ids = pa.concat_arrays(
            [self._ids, encode_words(self.tokenizer, uncached_words)]
        )
        # Frequent words tend to appear early, so the cache keeps the first words seen and never evicts.
        self._words, self._ids = (
            pa.concat_arrays([self._words, uncached_words])[: self._max_words],
            ids[: self._max_words],
        )
        return concat_token_ids(
            ids, RaggedArray(cache_idx[dict_encoded.indices.to_numpy()], words.offsets)
        )
