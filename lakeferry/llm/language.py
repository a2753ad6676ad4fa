"""Language identification using bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its frequent four-byte n-grams. The filters share their hash
functions and are stored together, with one bit per language in every cell, so ANDing an n-gram's cells gives
a bitmask of the languages that contain it. A text's hits are counted per language and corrected for
each filter's false positive rate, and the highest-scoring language is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
)

from lakeferry.llm.batches import MIB, Batches, split_batches, sliced_udf
from lakeferry.llm.frames import checkpoint_and_cleanup, text_bytes, with_struct_fields
from lakeferry.llm.hashing import hash_multipliers
from lakeferry.llm.ragged import RaggedArray, as_struct
from lakeferry.llm.words import translate_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MULTIPLIERS = hash_multipliers(3).astype(np.uint32)

# Lowercase ASCII letters and map every other ASCII byte to a space.
_CASE_FOLD_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Bit i of a cell belongs to `languages[i]`; `planes[p]` holds byte p of every cell."""

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def build(
        cls, profiles: dict[str, np.ndarray], cells_per_ngram: int = 8
    ) -> LanguageFilters:
        """Build a filter from each language's n-grams. Prediction ties are broken by the order of `profiles`."""
        num_cells = 1 << max(
            10,
            (
                cells_per_ngram * max(map(len, profiles.values()), default=0)
            ).bit_length(),
        )
        planes = np.zeros(((len(profiles) + 7) // 8, num_cells), np.uint8)
        rates = np.zeros(len(profiles))
        for lang_index, ngrams in enumerate(profiles.values()):
            cells = np.unique(_hash_to_cells(ngrams, num_cells))
            planes[lang_index // 8, cells] |= 1 << lang_index % 8
            rates[lang_index] = (len(cells) / num_cells) ** len(_MULTIPLIERS)
        return cls(list(profiles), planes, rates)

    def shares(self, ngrams: RaggedArray) -> np.ndarray:
        """Estimate the fraction of each row's n-grams found in each language, corrected for false positives."""
        cells = _hash_to_cells(ngrams.values, self.planes.shape[1])
        bin_offsets = ngrams.rows * 256
        bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        ).astype(float)
        hits = []
        for plane in self.planes:
            masks = reduce(np.bitwise_and, map(plane.take, cells))
            hits.append(
                np.bincount(bin_offsets + masks, minlength=256 * len(ngrams)).reshape(
                    -1, 256
                )
                @ bits
            )
        hit_rates = (
            np.hstack(hits)[:, : len(self.languages)]
            / np.maximum(ngrams.lengths, 1)[:, None]
        )
        return np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )


def train_language_filters(
    docs: DataFrame,
    *,
    min_rate: float = 5e-6,
    min_share: float = 0.1,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageFilters:
    """Count the n-grams of all labelled texts and build the filters.

    A language's profile includes n-grams with a relative frequency of at least `min_rate`, which caps its
    filter at 1 / `min_rate` entries. An n-gram is excluded if that frequency is below `min_share` times its
    frequency in another language, which removes noise from quotations and mislabelled rows. Rows with
    no label or no letters are ignored. Duplicate rows are counted each time.
    """
    labelled_df = docs.select(
        col(language_column).cast("string").alias("lang"),
        _pad_text(text_column).alias("text"),
    )
    partial_counts_df = labelled_df.filter("lang IS NOT NULL").mapInArrow(
        _count_ngrams, "lang string, ngram int, n bigint"
    )
    counts_df = checkpoint_and_cleanup(
        partial_counts_df.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    )

    totals_df = counts_df.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = [
        row.lang
        for row in totals_df.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"{language_column} has more than {MAX_LANGUAGES} different values"
        )
    rate = col("n") / col("total")
    frequent_df = (
        counts_df.join(broadcast(totals_df), "lang")
        .filter(rate >= min_rate)
        .select(
            "lang",
            "ngram",
            (rate / F.max(rate).over(Window.partitionBy("ngram"))).alias("share"),
        )
        .filter(col("share") >= min_share)
    )
    profiles = (
        frequent_df.groupBy("lang").agg(collect_list("ngram").alias("ngrams")).toArrow()
    )
    ngrams_by_lang = {
        lang.as_py(): ngrams.values.to_numpy()
        for lang, ngrams in zip(profiles["lang"], profiles["ngrams"])
    }
    return LanguageFilters.build(
        {
            lang: ngrams_by_lang[lang].view(np.uint32)
            for lang in languages
            if lang in ngrams_by_lang
        }
    )


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score`, the fraction of the full text's n-grams found in that language, without a shuffle.

    Null texts and texts without letters get 'und' and a score of 0, as do all texts if `filters` has no languages.
    Ties go to the language with the most training text. Rows are scored independently, including duplicates.
    """
    return with_struct_fields(docs, _predict_language(filters, text_column))


def keep_known_languages(
    docs: DataFrame,
    filters: LanguageFilters,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Filter to rows that `identify_languages` assigns a language with at least `min_score`, adding no columns.

    Prose in a trained language scores above 0.9, and passes the default threshold however much it quotes
    from one other trained language. Unknown languages and texts consisting only of codes are dropped.
    If `filters` has no languages, every text that contains a letter is kept.
    """
    with_letters_df = docs.filter(_has_letter(text_column))
    if not filters.languages:
        return with_letters_df
    return with_letters_df.filter(
        _predict_language(filters, text_column)["score"] >= min_score
    )


def _predict_language(filters: LanguageFilters, text_column: str) -> Column:
    def predict_batch(column: pa.Array, has_letter: pa.Array) -> pa.Array:
        if not filters.languages:
            return as_struct(
                lang_pred=pa.repeat(UNDETERMINED, len(column)),
                score=np.zeros(len(column)),
            )
        scores = filters.shares(_extract_ngrams(RaggedArray.of(column)))
        predictions = pa.array(filters.languages).take(scores.argmax(axis=1))
        return as_struct(
            lang_pred=pc.if_else(has_letter, predictions, UNDETERMINED),
            score=pc.if_else(has_letter, scores.max(axis=1), 0.0),
        )

    return sliced_udf(predict_batch, "lang_pred string, score double")(
        _pad_text(text_column), _has_letter(text_column)
    )


def _has_letter(text_column: str) -> Column:
    return coalesce(col(text_column).rlike(r"\p{L}"), lit(False))


def _pad_text(text_column: str) -> Column:
    """Pad both ends with two spaces so that no extracted n-gram crosses into an adjacent text in the batch."""
    return concat(lit(b"  "), text_bytes(text_column), lit(b"  "))


def _extract_ngrams(texts: RaggedArray) -> RaggedArray:
    """Return every four-byte window with a letter in either of its two middle bytes, encoded as uint32."""
    casefolded = translate_bytes(texts.values, _CASE_FOLD_TABLE)
    is_letter = casefolded != 0x20
    starts = np.flatnonzero(is_letter[1:-2] | is_letter[2:-1])
    windows = np.ndarray(len(casefolded) - 3, "<u4", casefolded, strides=1).copy()
    return RaggedArray(windows[starts], np.searchsorted(starts, texts.offsets))


def _hash_to_cells(ngrams: np.ndarray, num_cells: int) -> np.ndarray:
    """Return each n-gram's cell index under each hash function. `num_cells` must be a power of two."""
    return np.multiply.outer(_MULTIPLIERS, ngrams ^ (ngrams >> 15)) >> (
        33 - num_cells.bit_length()
    )


def _count_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 4 * MIB):
        for language in pc.unique(batch["lang"]):
            texts = RaggedArray.of(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            ngrams, counts = np.unique(
                _extract_ngrams(texts).values, return_counts=True
            )
            labels = pa.repeat(language, len(ngrams))
            yield pa.record_batch(
                {"lang": labels, "ngram": ngrams.view(np.int32), "n": counts}
            )
