"""BPE encoding using a table of the corpus's distinct words, and decoding using a vocabulary lookup table.

Applying BPE merges is the expensive step, so it runs once per distinct word. The token ids are then
joined back to the word positions. That join is split by frequency to avoid skew: common words, which would
be hot keys, are sent to every task as a size-limited lookup table, and only rare word occurrences are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StringType, StructField, StructType

from lakeferry.llm.batches import (
    KIB,
    Batches,
    coalesce_batches,
    release_memory,
    split_batches,
    sliced_udf,
    align_batches_to_groups,
)
from lakeferry.llm.frames import (
    document_key,
    alias_columns,
    private,
    checkpoint_and_cleanup,
    text_bytes,
    left_join_as_struct,
)
from lakeferry.llm.ragged import RaggedArray, as_lists, concat_ranges, run_offsets
from lakeferry.llm.tokenizer import (
    Vocabulary,
    concat_token_ids,
    encode_words,
    split_for_encoding,
)
from lakeferry.llm.words import (
    LOOKUP_BYTES,
    collect_common_words,
    count_words,
    lookup_word_indices,
)

# Passing a row to Python costs far more than a join, so each row looks up this many consecutive token ids.
_IDS_PER_ROW = 8
_ROWS_AT_ONCE = 30_000


def build_word_table(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Return each distinct `word` in the corpus with its count `n` and its token `ids`."""

    def add_token_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or vocabulary.load()
            yield batch.append_column("ids", encode_words(tokenizer, batch["word"]))
        del tokenizer
        release_memory()

    word_counts = count_words(docs, text_column, split_for_encoding)
    return word_counts.mapInArrow(
        add_token_ids, "word binary, n bigint, ids array<int>"
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    max_common_words: int = 400_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `ids`, the token ids of the full text, without added special tokens, truncation or padding.

    `max_common_words` limits the lookup table sent to every task and affects only the query plan. Null text
    is treated as empty and produces no tokens. Null or duplicate document ids and duplicate rows are allowed:
    each row gets the token ids of its own text. Empty input returns no rows.
    """
    word_table = checkpoint_and_cleanup(build_word_table(docs, vocabulary, text_column))
    common_table = collect_common_words(word_table, max_common_words).sort_by(
        [("n", "descending")]
    )
    common_words, common_ids = (
        common_table[name].combine_chunks() for name in ("word", "ids")
    )
    doc_key = document_key(id_column, text_column)
    text = text_bytes(text_column)

    def extract_rare_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, LOOKUP_BYTES):
            words = split_for_encoding(RaggedArray.of(batch["text"]))
            word_bytes = words.spellings.to_binary()
            rare_indices = np.flatnonzero(
                lookup_word_indices(word_bytes, common_words) < 0
            )
            rows = np.searchsorted(words.offsets, rare_indices, "right") - 1
            key_batch = batch.drop_columns("text").take(rows)
            positions = pa.array(rare_indices - words.offsets[rows], pa.int32())
            yield key_batch.append_column("position", positions).append_column(
                "word", word_bytes.take(rare_indices)
            )

    def encode_word_ranks(column: pa.Array) -> pa.Array:
        words = split_for_encoding(RaggedArray.of(column))
        return _to_varints(
            RaggedArray(
                lookup_word_indices(words.spellings.to_binary(), common_words) + 1,
                words.offsets,
            )
        ).to_binary()

    def assemble_token_ids(encoded_ranks: pa.Array, rare_words: pa.Array) -> pa.Array:
        ranks = _from_varints(RaggedArray.of(encoded_ranks))
        positions, rare_ids = rare_words.flatten().flatten()
        rare_indices = (
            np.repeat(ranks.starts, rare_words.value_lengths().fill_null(0).to_numpy())
            + positions.to_numpy()
        )
        lookup_indices = ranks.values - 1
        lookup_indices[rare_indices] = len(common_ids) + np.arange(len(rare_indices))
        return concat_token_ids(
            pa.concat_arrays([common_ids, rare_ids]),
            RaggedArray(lookup_indices, ranks.offsets),
        ).to_lists()

    rare_occurrences = docs.select(
        *alias_columns(doc_key), text.alias("text")
    ).mapInArrow(
        extract_rare_words,
        "id_hash bigint, text_hash bigint, position int, word binary",
    )
    by_document = (
        rare_occurrences.join(word_table, "word")
        .repartition(*doc_key)
        .groupBy(*doc_key)
    )
    rare_ids = checkpoint_and_cleanup(
        by_document.agg(collect_set(struct("position", "ids")).alias("words"))
    )

    # Represent documents as word ranks in the final join, since ranks are a third of the size of the text.
    ranks_column = private("ranks")
    rare_column = private("rare")
    docs_with_ranks = docs.withColumn(
        ranks_column, sliced_udf(encode_word_ranks, "binary", LOOKUP_BYTES)(text)
    )
    token_ids = sliced_udf(assemble_token_ids, "array<int>", 256 * KIB)(
        ranks_column, col(rare_column)["words"]
    )
    return (
        left_join_as_struct(docs_with_ranks, doc_key, rare_ids, rare_column)
        .withColumn("ids", token_ids)
        .drop(ranks_column, rare_column)
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids"
) -> DataFrame:
    """Replace a column of token ids with `decoded`, the detokenized text including special tokens.

    The ids are broadcast-joined to the fixed-size table of vocabulary pieces, so each row's pieces stay
    in the same partition and no shuffle is needed. Unknown and null ids are skipped; a null or empty
    list decodes to an empty string. Rows are decoded independently, including duplicates.
    """
    tokenizer = vocabulary.load()
    piece_to_id = tokenizer.get_vocab(with_added_tokens=True)
    decoder = tokenizer.decoder
    vocab_table = pa.table(
        {"id": pa.array(piece_to_id.values(), pa.int32()), "piece": list(piece_to_id)}
    )
    piece_lookup = encoded.sparkSession.createDataFrame(vocab_table)

    def decode_pieces(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(
            coalesce_batches(batches, _ROWS_AT_ONCE), ["row"]
        ):
            doc_offsets = run_offsets(batch["row"].to_numpy())
            if not np.array_equal(
                batch["start"].to_numpy(),
                _IDS_PER_ROW * concat_ranges(0, np.diff(doc_offsets)),
            ):
                raise RuntimeError("the pieces of a text came out of order")
            flat_pieces = batch["pieces"].flatten()
            valid_indices = np.flatnonzero(
                flat_pieces.is_valid().to_numpy(zero_copy_only=False)
            )
            piece_lists = as_lists(
                flat_pieces.drop_null(),
                np.searchsorted(valid_indices, _IDS_PER_ROW * doc_offsets),
            )
            texts = (
                pa.array(map(decoder.decode, piece_lists.to_pylist()))
                if decoder
                else pc.binary_join(piece_lists, " ")
            )
            yield pa.record_batch(
                {"others": batch["others"].take(doc_offsets[:-1]), "decoded": texts}
            )

    passthrough_columns = (
        "`" + name.replace("`", "``") + "`"
        for name in encoded.drop(ids_column, "decoded").columns
    )
    passthrough = struct(*passthrough_columns, lit("").alias("decoded"))
    chunks = encoded.select(
        monotonically_increasing_id(), passthrough, col(ids_column)
    ).toDF("row", "others", "ids")
    chunks = chunks.selectExpr(
        "*",
        f"explode(sequence(0, greatest(size(ids) - 1, 0), {_IDS_PER_ROW})) AS start",
    )
    for i in range(_IDS_PER_ROW):
        token_id = get("ids", col("start") + i)
        chunks = chunks.join(
            broadcast(piece_lookup.toDF(f"id_{i}", f"piece_{i}")),
            token_id == col(f"id_{i}"),
            "left",
        )

    # Only the first chunk of each document carries the passthrough columns.
    chunk_pieces = array(*(f"piece_{i}" for i in range(_IDS_PER_ROW))).alias("pieces")
    joined = chunks.select(
        "row", "start", chunk_pieces, expr("if(start > 0, NULL, others) AS others")
    )
    texts = joined.mapInArrow(
        decode_pieces,
        StructType([joined.schema["others"], StructField("decoded", StringType())]),
    )
    return texts.select(
        col("others").withField("decoded", col("decoded")).alias("row")
    ).select("row.*")


def _to_varints(numbers: RaggedArray) -> RaggedArray:
    """Encode non-negative integers as little-endian base-128 varints; the high bit marks each value's last byte."""
    sizes = 1 + sum(numbers.values >= 1 << bits for bits in (7, 14, 21, 28))
    varints = RaggedArray.by_lengths(
        (np.repeat(numbers.values, sizes) >> 7 * concat_ranges(0, sizes)).astype(
            np.uint8
        )
        & 127,
        sizes,
    )
    varints.values[varints.ends - 1] |= 128
    return RaggedArray(varints.values, varints.offsets[numbers.offsets])


def _from_varints(varints: RaggedArray) -> RaggedArray:
    offsets = np.append(0, np.flatnonzero(varints.values >= 128) + 1)
    shifted = (varints.values & 127) << 7 * concat_ranges(0, np.diff(offsets))
    return RaggedArray(
        np.add.reduceat(shifted, offsets[:-1]),
        np.searchsorted(offsets, varints.offsets),
    )
