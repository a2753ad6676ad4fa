import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry.llm import bpe, queries
from lakeferry.llm.ragged import RaggedArray
from lakeferry.llm.tokenizer import CachingEncoder, Vocabulary
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_results,
    get_sample_dir,
    read_sample_rows,
)

EDGE_CASE_FRAGMENTS = [
    *"aJsE1.,!'<| \n\x1c\x85 ̸̌́éΣİ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'ll",
    "the",
]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return CachingEncoder(vocabulary, max_words=200)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(max_size=30),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    actual = (
        encoder.encode(RaggedArray.of(pa.array(texts, pa.string())))
        .to_lists()
        .to_pylist()
    )
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("max_common_words", [0, 300])
def test_encode_preserves_token_order_after_join(
    spark, spark_settings, vocabulary, tokenizer, max_common_words
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    input_rows = [
        (doc_id, generate_text(doc_id, 60).capitalize() + ".") for doc_id in range(30)
    ] + make_edge_case_rows()
    encoded_df = bpe.encode(
        create_documents_df(spark, input_rows),
        vocabulary,
        max_common_words=max_common_words,
    )
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in input_rows
    ]
    assert_same_rows(collect_results(encoded_df, "doc_id", "ids"), expected)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2**31 - 1) | st.sampled_from([127, 128, 2**14, 2**21])),
        max_size=4,
    )
)
def test_word_ranks_round_trip_through_varints(rank_lists):
    packed = bpe._to_varints(
        RaggedArray.of(pa.array(rank_lists, pa.list_(pa.int32())))
    ).to_binary()
    assert (
        bpe._from_varints(RaggedArray.of(packed)).to_lists().to_pylist() == rank_lists
    )


def test_word_table_has_one_row_per_distinct_word(spark, vocabulary, tokenizer):
    words_df = bpe.build_word_table(
        create_documents_df(
            spark, [(1, "Ferry, ferry"), (2, "ferry\tlakeferry"), (3, None)]
        ),
        vocabulary,
    )
    expected_counts = {"ferry": 3, ",": 1, "lakeferry": 1}
    assert_same_rows(
        words_df,
        [
            (word.encode(), n, tokenizer.encode(word).ids)
            for word, n in expected_counts.items()
        ],
    )


def test_decode_skips_unknown_ids_and_does_not_split_long_rows(
    spark, as_if_large, monkeypatch, vocabulary, tokenizer
):
    monkeypatch.setattr(bpe, "_ROWS_AT_ONCE", 50)
    id_lists = [
        None,
        [],
        [49406, 320, 49407],
        [None, 5, 10**6, 6],
        [10**6],
        list(range(1000, 3000)),
        [7],
        [7],
    ]
    decoded_df = bpe.decode(
        create_documents_df(
            spark, [(None, ids) for ids in id_lists], "doc_id bigint, ids array<int>"
        ),
        vocabulary,
    )
    expected = [
        (
            None,
            tokenizer.decode(list(filter(None, ids or [])), skip_special_tokens=False),
        )
        for ids in id_lists
    ]
    assert_same_rows(collect_results(decoded_df, "doc_id", "decoded"), expected)


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="each word on its own"):
        Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        rows(
            bpe.decode(
                bpe.encode(create_documents_df(spark, []), vocabulary), vocabulary
            )
        )
        == []
    )


def test_token_round_trip_matches_tokenizer_on_sample_documents(spark, tokenizer):
    def checksum(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in read_sample_rows()
    ]
    expected = [
        (
            doc_id,
            len(ids),
            checksum(" ".join(map(str, ids))),
            checksum(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded
    ]
    assert_same_rows(queries.token_round_trip(spark, get_sample_dir()), expected)
