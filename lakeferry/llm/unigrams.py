"""Unigram language model with additive smoothing, used as the baseline for other language models."""

from __future__ import annotations

from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, size

from lakeferry.llm.batches import sliced_udf
from lakeferry.llm.frames import (
    document_key,
    alias_columns,
    private,
    checkpoint_and_cleanup,
    text_bytes,
    with_struct_fields,
    left_join_as_struct,
)
from lakeferry.llm.ragged import RaggedArray, as_lists, as_struct
from lakeferry.llm.words import (
    LOOKUP_BYTES,
    collect_common_words,
    count_words,
    lower_case_words,
    lookup_word_indices,
)


def score_unigrams(
    docs: DataFrame,
    train_docs: DataFrame,
    *,
    smoothing: float = 0.1,
    max_common_words: int = 400_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `n_tokens`, `n_known` (seen in training), `train_tokens` and `base_score`, the text's log10 probability.

    Text is ASCII-lowercased and split on ASCII whitespace, and an end-of-sequence (EOS) token is appended.
    A token with count c has probability (c + smoothing) / (N + smoothing * (V + 1)), where N is the number of
    training tokens and V is the vocabulary size. All counts are exact: up to `max_common_words` frequent words
    are looked up within each task, which removes the hot keys from the join used for the remaining words.

    Null text is treated as empty and yields only the EOS token. Duplicate training rows are all counted, and
    an empty training set makes every score 0. IDs may be null or duplicated. Empty `docs` returns no rows.
    """
    word_counts = checkpoint_and_cleanup(
        count_words(train_docs, text_column, lower_case_words)
    )
    eos_count = train_docs.count()
    total_words, distinct_words = word_counts.agg(F.sum("n"), count("*")).first()
    train_tokens = (total_words or 0) + eos_count
    log_total = log10(train_tokens + smoothing * (distinct_words + bool(eos_count) + 1))

    common_words = collect_common_words(word_counts, max_common_words)
    common_vocab = common_words["word"].combine_chunks()
    # Words outside the common vocabulary get index -1, which selects the trailing 0.
    log_counts = np.append(np.log10(common_words["n"].to_numpy() + smoothing), 0)

    def score_common_words(texts: pa.Array) -> pa.Array:
        tokenized = lower_case_words(RaggedArray.of(texts))
        tokens = tokenized.spellings.to_binary()
        vocab_indices = RaggedArray(
            lookup_word_indices(tokens, common_vocab), tokenized.offsets
        )
        rare_positions = np.flatnonzero(vocab_indices.values < 0)
        return as_struct(
            n_words=tokenized.counts,
            common_sum=np.bincount(
                vocab_indices.rows, log_counts[vocab_indices.values], len(vocab_indices)
            ).astype(float),
            rare=as_lists(
                tokens.take(rare_positions),
                np.searchsorted(rare_positions, tokenized.offsets),
            ),
        )

    key = document_key(id_column, text_column)
    score_udf = sliced_udf(
        score_common_words,
        "n_words bigint, common_sum double, rare array<binary>",
        LOOKUP_BYTES,
    )
    scored = docs.select(
        *alias_columns(key), score_udf(text_bytes(text_column)).alias("part")
    ).select(*key, "part.*")
    partial_scores = checkpoint_and_cleanup(scored.dropDuplicates(list(key)))
    rare_scores = (
        partial_scores.select(*key, explode("rare").alias("word"))
        .join(word_counts, "word")
        .groupBy(*key)
        .agg(
            count("*").alias("rare_known"),
            F.sum(F.log10(col("n") / smoothing + 1)).alias("rare_gain"),
        )
    )

    n_tokens = col("n_words") + 1
    n_rare = col("n_rare")
    log_counts_sum = (
        col("common_sum")
        + n_rare * log10(smoothing)
        + col("rare_gain")
        + log10(eos_count + smoothing)
    )
    scores = (
        partial_scores.withColumn("n_rare", size("rare"))
        .join(rare_scores, list(key), "left")
        .fillna(0, ["rare_known", "rare_gain"])
        .select(
            *key,
            n_tokens.alias("n_tokens"),
            (col("n_words") - n_rare + col("rare_known") + int(bool(eos_count))).alias(
                "n_known"
            ),
            lit(train_tokens).cast("bigint").alias("train_tokens"),
            (log_counts_sum - n_tokens * log_total).alias("base_score"),
        )
    )
    scores_column = private("scores")
    return with_struct_fields(
        left_join_as_struct(docs, key, scores, scores_column), col(scores_column)
    ).drop(scores_column)
