"""Exact and fuzzy license text matching using diagonal voting.

Every word k-gram in every document is hashed and joined to its positions in the templates. A hit at
word i of a document and word j of a template votes for the diagonal i - j. An exact match puts all its
votes on one diagonal, and each inserted or deleted word shifts later votes to an adjacent one, so nearby
diagonals are merged into bands. Bands with enough votes are verified by aligning the template against the
words they cover. Each template's k and vote threshold are chosen so that there are no false negatives.

Hits are partitioned by document, so a common license causes no skew. Only candidate texts, those that
may have a band, are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    lag,
    posexplode_outer,
)

from lakeferry.llm.batches import sliced_udf
from lakeferry.llm.frames import (
    document_key,
    alias_columns,
    private,
    split_by_bloom_filter,
    checkpoint_and_cleanup,
    text_bytes,
    left_join_as_struct,
)
from lakeferry.llm.license_templates import TEMPLATES, Template
from lakeferry.llm.ragged import RaggedArray, as_lists, concat_ranges
from lakeferry.llm.words import Words, byte_class, ascii_lowercase, split_words

MAX_TEMPLATE_WORDS = 1_000_000

_LETTERS = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

_SPAN = pa.struct(
    {
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "similarity": pa.float64(),
    }
)
_SPAN_TYPE = (
    "first_word bigint, last_word bigint, template int, label string, similarity double"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    gram_words: int = 3,
    min_similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of all spans that match a template, ordered by position.

    Each span has a zero-based `first_word` and `last_word`, the `template` index and `label`, and a
    `similarity`: the length of the longest common word subsequence divided by the greater of the span and
    template lengths. Templates too short to tolerate a missing word (up to four words by default) must match
    exactly. Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A fuzzy
    match is dropped if it overlaps a better match of the same template. `gram_words` is the maximum k and
    does not affect results.

    Null text is treated as empty and has no spans. Null ids, duplicate ids and duplicate rows are supported:
    each row gets the spans of its own text. Spans of different templates may overlap. Empty input returns no rows.
    """
    template_words = _words(
        RaggedArray.of(
            pa.array([template.wording for template in templates], pa.string())
        )
    )
    if not (
        templates
        and template_words.counts.all()
        and template_words.counts.sum() <= MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"each template needs a word, and all together at most {MAX_TEMPLATE_WORDS}"
        )
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    doc_key = document_key(id_column, text_column)
    text = text_bytes(text_column)
    corpus_df = docs.select(*alias_columns(doc_key), text.alias("text"))
    matchers = [
        _MatchCriteria(words, min_similarity)
        for words in _to_word_lists(template_words).to_pylist()
    ]
    labels = [template.label for template in templates]

    hits_df = _join_template_ngrams(corpus_df, template_words, matchers, gram_words)
    group_keys = [*doc_key, "template", "slack", "votes_needed"]
    diagonals_df = (
        hits_df.repartition(*doc_key)
        .groupBy(*group_keys, "diagonal")
        .agg(count("*").alias("votes"))
    )
    diagonal_window = Window.partitionBy(*group_keys).orderBy("diagonal")
    is_band_start = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "slack"
    )
    bands_df = checkpoint_and_cleanup(
        diagonals_df.withColumn("band", count_if(is_band_start).over(diagonal_window))
        .groupBy(*group_keys, "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("diagonal").alias("low"),
            F.max("diagonal").alias("high"),
        )
        .filter(col("votes") >= col("votes_needed"))
        .groupBy(*doc_key, "template")
        .agg(collect_list(array("low", "high")).alias("bands"))
    )

    def verify_candidates(
        column: pa.Array, template_ids: pa.Array, band_lists: pa.Array
    ) -> pa.Array:
        results = []
        for words, template_id, bands in zip(
            _to_word_lists(_words(RaggedArray.of(column))),
            template_ids.to_pylist(),
            band_lists.to_pylist(),
        ):
            matches = matchers[template_id].best_spans(words.values, bands)
            results.append(
                [
                    (first, last, template_id, labels[template_id], similarity)
                    for first, last, similarity in matches
                ]
            )
        return pa.array(results, pa.list_(_SPAN))

    candidates_df, _ = split_by_bloom_filter(corpus_df, bands_df, list(doc_key))
    matched_spans = sliced_udf(verify_candidates, f"array<struct<{_SPAN_TYPE}>>")(
        "text", "template", "bands"
    )
    verified_df = candidates_df.join(bands_df, list(doc_key)).select(
        *doc_key, "template", matched_spans.alias("spans")
    )
    deduplicated_df = verified_df.dropDuplicates([*doc_key, "template"])
    spans_df = deduplicated_df.groupBy(*doc_key).agg(
        array_sort(flatten(collect_list("spans"))).alias("spans")
    )

    count_column = private("count")
    matches_column = private("found")
    with_counts_df = docs.withColumn(
        count_column, sliced_udf(_count_words, "bigint")(text)
    )
    output_columns = {
        "n_words": col(count_column),
        "licenses": coalesce(col(matches_column)["spans"], array()),
    }
    return (
        left_join_as_struct(with_counts_df, doc_key, spans_df, matches_column)
        .withColumns(output_columns)
        .drop(count_column, matches_column)
    )


class _MatchCriteria:
    """Match criteria for one template: a span needs at least `needed` matching words and at most `longest` in total."""

    def __init__(self, template_words: list[bytes], min_similarity: float):
        self.length = len(template_words)
        self.min_similarity = min_similarity
        self.needed = ceil(round(self.length * min_similarity, 9))
        self.longest = (
            self._room(self.length) if self.needed < self.length else self.length
        )
        self.slack = self.longest - self.length
        self.places: dict[bytes, int] = {}
        for position, word in enumerate(template_words):
            self.places[word] = self.places.get(word, 0) | 1 << position

    def sure_votes(self, gram_words: int) -> tuple[int, int]:
        """Return the largest k that guarantees a hit for every matching span, and the minimum number of hits.

        Each deleted or inserted word may start a new run of matching words, and a run of length r has r - k + 1 hits.
        """
        max_runs = {
            num_matched: 1
            + self.length
            + min(self._room(num_matched), self.longest)
            - 2 * num_matched
            for num_matched in range(self.needed, self.length + 1)
        }
        for width in range(min(gram_words, self.length), 1, -1):
            min_votes = min(
                num_matched - num_runs * (width - 1)
                for num_matched, num_runs in max_runs.items()
            )
            if min_votes > 0:
                return width, min_votes
        return 1, self.needed

    def best_spans(
        self, words: pa.Array, bands: list[list[int]]
    ) -> list[tuple[int, int, float]]:
        """Return (first word, last word, similarity) for the best matches in `bands`, given as [low, high] diagonals."""
        candidates = set()
        for low, high in bands:
            start = max(low - self.slack, 0)
            candidates.update(
                self._similar_spans(
                    words[start : high + self.longest].to_pylist(), start
                )
            )
        selected, covered = [], set()
        for first, last, similarity in sorted(
            candidates, key=lambda span: (-span[2], span[1] - span[0], span[0])
        ):
            if similarity == 1 or covered.isdisjoint(range(first, last + 1)):
                selected.append((first, last, similarity))
                covered.update(range(first, last + 1))
        return selected

    def _similar_spans(
        self, words: list[bytes], start: int
    ) -> Iterator[tuple[int, int, float]]:
        """Yield matching spans using the bit-parallel longest common subsequence algorithm (Hyyrö, 2004).

        `lcs_row` has a 0 bit for each matched word.
        """
        word_masks = [self.places.get(word, 0) for word in words]
        full_mask = (1 << self.length) - 1
        start_mask = full_mask >> self.needed - 1
        for first in range(len(words) - self.needed + 1):
            if not word_masks[first] & start_mask:
                continue
            lcs_row = full_mask
            for last, word_mask in enumerate(
                word_masks[first : first + self.longest], first
            ):
                if match_bits := lcs_row & word_mask:
                    lcs_row = (lcs_row + match_bits | lcs_row - match_bits) & full_mask
                    similarity = (self.length - lcs_row.bit_count()) / max(
                        self.length, last - first + 1
                    )
                    if similarity >= self.min_similarity:
                        yield start + first, start + last, similarity

    def _room(self, num_matched: int) -> int:
        return floor(round(num_matched / self.min_similarity, 9))


def _join_template_ngrams(
    corpus_df: DataFrame,
    template_words: Words,
    matchers: list[_MatchCriteria],
    gram_words: int,
) -> DataFrame:
    """Join all corpus k-grams to a broadcast index of template k-grams."""
    lengths = template_words.counts
    widths, min_votes = np.array(
        [matcher.sure_votes(gram_words) for matcher in matchers]
    ).T
    distinct_widths = np.unique(widths).tolist()
    ngram_counts = lengths - widths + 1
    template_ids = np.repeat(np.arange(len(lengths)), ngram_counts)
    positions = concat_ranges(0, ngram_counts)
    index = pa.table(
        {
            "gram": template_words.hasher()
            .of(template_words.offsets[template_ids] + positions, widths[template_ids])
            .view(np.int64),
            "template": template_ids.astype(np.int32),
            "place": positions.astype(np.int32),
            "slack": np.array([matcher.slack for matcher in matchers])[template_ids],
            "votes_needed": min_votes[template_ids],
        }
    )
    ngram_udf = sliced_udf(
        partial(_hash_ngrams, widths=distinct_widths), "array<bigint>"
    )
    ngrams_df = corpus_df.select(
        "*", posexplode_outer(ngram_udf("text")).alias("at", "gram")
    ).drop("text")
    hits_df = ngrams_df.join(
        broadcast(corpus_df.sparkSession.createDataFrame(index)), "gram"
    )
    return hits_df.withColumn(
        "diagonal", expr(f"int(at div {len(distinct_widths)}) - place")
    )


def _words(texts: RaggedArray) -> Words:
    return split_words(ascii_lowercase(texts), _LETTERS)


def _to_word_lists(words: Words) -> pa.Array:
    return as_lists(words.spellings.to_binary(), words.offsets)


def _count_words(column: pa.Array) -> pa.Array:
    return pa.array(_words(RaggedArray.of(column)).counts)


def _hash_ngrams(column: pa.Array, widths: list[int]) -> pa.Array:
    """Return each text's n-gram hashes, ordered by start word and then width (0 if too few words remain)."""
    words = _words(RaggedArray.of(column))
    hasher = words.hasher()
    total_words = len(words.spellings)
    words_left = np.repeat(words.offsets[1:], words.counts) - np.arange(total_words)
    ngrams = np.zeros((total_words, len(widths)), np.int64)
    for width_index, width in enumerate(widths):
        hashes = hasher.rolling(width).view(np.int64)
        ngrams[: len(hashes), width_index] = hashes * (
            words_left[: len(hashes)] >= width
        )
    return RaggedArray(ngrams.ravel(), len(widths) * words.offsets).to_lists()
