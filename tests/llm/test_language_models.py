import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from lakeferry.llm import context_mixing, queries
from lakeferry.llm.context_mixing import train_context_model, score_texts
from lakeferry.llm.ragged import RaggedArray
from lakeferry.llm.unigrams import score_unigrams
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_results,
    get_sample_dir,
    read_sample_rows,
)

BASELINE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def brute_force_unigram_scores(input_rows, train_rows):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in input_rows:
        token_counts = [counts[token] for token in tokenize(text)]
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), sum(log10((n + 0.1) / denominator) for n in token_counts)


@pytest.fixture(scope="module")
def model(spark):
    return train_context_model(
        create_documents_df(
            spark,
            [(i, generate_text(i, 200)) for i in range(60)] + make_edge_case_rows(),
        )
    )


def compute_code_lengths(model, *texts):
    padded = [b"\xff" * 7 + text for text in texts]
    ragged = RaggedArray.by_lengths(
        np.frombuffer(b"".join(padded), np.uint8), list(map(len, padded))
    )
    return context_mixing._code_lengths(ragged, model)


@pytest.mark.parametrize("max_common_words", [0, 50])
def test_unigram_baseline_uses_exact_word_counts(spark, max_common_words):
    input_rows = [
        (i, generate_text(i, 50).title()) for i in range(40)
    ] + make_edge_case_rows()
    train_rows = input_rows[:30] + input_rows[-5:]
    scored_df = score_unigrams(
        create_documents_df(spark, input_rows),
        create_documents_df(spark, train_rows),
        max_common_words=max_common_words,
    )
    assert_same_rows(
        collect_results(scored_df, *BASELINE_COLUMNS),
        brute_force_unigram_scores(input_rows, train_rows),
    )


@pytest.mark.parametrize("size", [1, 700])
def test_next_byte_probabilities_sum_to_one(model, size):
    prefix = generate_text(500, 200).encode()[:size]
    prefix_nats, *extended_nats = compute_code_lengths(
        model, prefix, *(prefix + bytes([byte]) for byte in range(256))
    )
    assert np.exp(prefix_nats - np.array(extended_nats)).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_single_order_model_matches_training_frequencies(spark):
    single_order_model = train_context_model(
        create_documents_df(spark, [(i, "ab" if i % 4 else "ac") for i in range(400)]),
        [1],
    )
    a_nats, ab_nats, ac_nats = compute_code_lengths(
        single_order_model, b"a", b"ab", b"ac"
    )
    assert np.exp([a_nats - ab_nats, a_nats - ac_nats]) == pytest.approx(
        [0.75, 0.25], abs=0.02
    )


def test_online_learning_reduces_code_length_of_out_of_distribution_text(
    model, monkeypatch
):
    text = generate_text(501, 2000)[::-1].encode()
    adaptive_nats = compute_code_lengths(model, text)
    monkeypatch.setattr(context_mixing, "_MAP_RATE", 0)
    mixer_only_nats = compute_code_lengths(model, text)
    monkeypatch.setattr(context_mixing, "_MIXER_RATE", 0)
    assert adaptive_nats < mixer_only_nats < 0.9 * compute_code_lengths(model, text)


def test_scores_depend_only_on_text_and_distinguish_prose_from_noise(spark, model):
    prose = generate_text(502, 300)
    input_rows = [(1, prose), (2, prose[::-1]), (3, prose), *make_edge_case_rows()]
    actual = collect_results(
        score_texts(create_documents_df(spark, input_rows), model),
        "doc_id",
        "text",
        "score",
        "bits_per_byte",
    )
    assert len(actual) == len(input_rows)
    for _, text, score, _ in actual:
        (nats,) = compute_code_lengths(model, (text or "").encode() + b"\xff")
        assert score < 0 and score == pytest.approx(-nats / np.log(10))
    bits_per_byte = {doc_id: value for doc_id, _, _, value in actual}
    assert (
        bits_per_byte[1] == bits_per_byte[3] < 2.2
        and bits_per_byte[2] > 2 * bits_per_byte[1]
    )


@pytest.mark.parametrize("copies", [1, 8])
def test_retains_rare_and_hash_colliding_contexts(spark, copies):
    text = generate_text(503, 2000)
    trained_model = train_context_model(
        create_documents_df(spark, [(1, text)] * copies)
    )
    padded = np.frombuffer(b"\xff" * 7 + text.encode() + b"\xff", np.uint8)
    windows = context_mixing._byte_windows(
        RaggedArray.by_lengths(padded, [len(padded)])
    ).astype(np.uint64)
    _, gates = trained_model.predictions(windows)
    assert (gates == 0b1111).all()


@pytest.mark.parametrize("max_common_contexts", [0, 500])
def test_joined_and_in_memory_contexts_produce_same_scores(
    spark, as_if_large, max_common_contexts
):
    input_rows = [(i, generate_text(i, 50)) for i in range(100)] + make_edge_case_rows()
    train_df = create_documents_df(spark, input_rows[30:])
    in_memory_model = train_context_model(train_df)
    split_model = train_context_model(train_df, max_common_contexts=max_common_contexts)
    assert in_memory_model.rare.isEmpty() and split_model.empty <= max_common_contexts
    assert split_model.empty + split_model.rare.count() == in_memory_model.empty

    actual = collect_results(
        score_texts(create_documents_df(spark, input_rows), split_model),
        "doc_id",
        "text",
        "score",
    )
    assert Counter(row[:2] for row in actual) == Counter(input_rows)
    nats = compute_code_lengths(
        in_memory_model, *((text or "").encode() + b"\xff" for _, text, _ in actual)
    )
    assert [score for *_, score in actual] == pytest.approx(-nats / np.log(10))


def test_untrained_model_is_uniform_and_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    docs_df = create_documents_df(spark, [(1, "a b")])
    untrained_model = train_context_model(empty_df)
    assert collect_results(score_texts(docs_df, untrained_model), "bits_per_byte") == [
        (pytest.approx(8),)
    ]
    assert collect_results(score_unigrams(docs_df, empty_df), *BASELINE_COLUMNS) == [
        (1, 3, 0, 0, pytest.approx(0))
    ]
    assert (
        collect_results(
            score_unigrams(score_texts(empty_df, untrained_model), docs_df), "score"
        )
        == []
    )


def test_likelihood_report_on_sample_documents(spark):
    input_rows = read_sample_rows()
    held_out_ids = {
        doc_id for doc_id, _ in input_rows if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    baseline = brute_force_unigram_scores(
        input_rows, [row for row in input_rows if row[0] not in held_out_ids]
    )
    actual = rows(queries.document_likelihoods(spark, get_sample_dir()))
    assert_same_rows(
        [row[:6] for row in actual],
        [(doc_id, doc_id in held_out_ids, *rest) for doc_id, *rest in baseline],
    )
    assert np.median([row[-1] for row in actual if row[1]]) < 2.8


def test_finished_texts_are_dropped_from_batch_and_hash_collisions_do_not_affect_scores(
    model, monkeypatch
):
    texts = [
        generate_text(504, 300).encode()[:size] + bytes(6)
        for size in (0, 249, 250, 251, 900)
    ]
    unbatched_nats = [compute_code_lengths(model, text)[0] for text in texts]
    batch_sizes = []
    original_code = context_mixing._Mixer.code

    def record_batch_size(mixer, inputs, gates):
        batch_sizes.append(len(gates))
        return original_code(mixer, inputs, gates)

    monkeypatch.setattr(context_mixing._Mixer, "code", record_batch_size)
    monkeypatch.setattr(context_mixing, "_LOOKUP_SLOTS", 16)
    assert compute_code_lengths(model, *texts).tolist() == unbatched_nats
    assert batch_sizes == [5, 2, 1, 1]
