import random
import string
import zlib

import numpy as np

from lakeferry.llm import queries
from lakeferry.llm.language import (
    LanguageFilters,
    identify_languages,
    keep_known_languages,
    train_language_filters,
)
from lakeferry.llm.ragged import RaggedArray
from tests.compare import assert_same_rows, get_query_plan, records
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_results,
    get_sample_dir,
    read_sample_rows,
)

SCHEMA = "doc_id bigint, text string, lang string"


def make_synthetic_language(lang_id):
    rng = random.Random(lang_id)
    letters = "абвгдежзиклмн" if lang_id == 3 else string.ascii_lowercase
    return tuple("".join(rng.choices(letters, k=rng.randint(2, 3))) for _ in range(15))


def make_labelled_rows(count=330):
    """Generate labelled rows in 11 languages so that the language bitmasks span two bytes."""
    return [
        (n, generate_text(n, 80, make_synthetic_language(n % 11)), f"l{n % 11}")
        for n in range(count)
    ]


def test_identifies_unseen_texts_despite_label_noise(spark):
    rows = make_labelled_rows(440)
    train_rows = [
        (n, text, "l0" if n % 29 == 0 else lang) for n, text, lang in rows[:330]
    ] + [(None, "quux", None)]
    filters = train_language_filters(create_documents_df(spark, train_rows, SCHEMA))
    predictions_df = identify_languages(
        create_documents_df(spark, rows[330:], SCHEMA), filters
    )
    actual = collect_results(predictions_df, "lang", "lang_pred", "score")
    assert len(actual) == 110 and all(
        lang == predicted and 0.8 < score <= 1 for lang, predicted, score in actual
    )


def test_only_texts_without_letters_are_undetermined(spark):
    rows = make_edge_case_rows()
    filters = train_language_filters(
        create_documents_df(spark, [(*row, "xx") for row in rows], SCHEMA)
    )
    actual = collect_results(
        identify_languages(create_documents_df(spark, rows), filters),
        "text",
        "lang_pred",
        "score",
    )
    assert len(actual) == len(rows)
    for text, predicted, score in actual:
        has_letter = any(map(str.isalpha, text or ""))
        assert predicted == ("xx" if has_letter else "und") and 0 <= score <= has_letter


def test_corrects_for_false_positives_in_saturated_filter():
    ngrams = (
        np.random.default_rng(0)
        .choice(1 << 32, 60_000, replace=False)
        .astype(np.uint32)
    )
    filters = LanguageFilters.build(
        {"full": ngrams[:30_000], "sparse": ngrams[30_000:32_000]}, cells_per_ngram=1
    )
    assert filters.false_positive_rates[0] > 0.7
    full_score, sparse_score = filters.shares(
        RaggedArray.by_lengths(ngrams[30_000:40_000], [10_000])
    )[0]
    assert full_score < 0.1 and abs(sparse_score - 0.2) < 0.02


def test_filter_drops_only_unknown_languages_and_texts_without_letters(spark):
    valid_rows = make_labelled_rows()
    mixed_language_text = f"{valid_rows[1][1]} {valid_rows[2][1][:400]}"
    valid_rows += [
        valid_rows[0],
        (None, valid_rows[1][1], None),
        (800, mixed_language_text, None),
    ]
    rejected_rows = [
        (900, "漢字かな交じり文 " * 9, None),
        (901, None, "l1"),
        (902, "12 + 34", "l1"),
    ]
    docs_df = create_documents_df(spark, valid_rows + rejected_rows, SCHEMA)
    filtered_df = keep_known_languages(docs_df, train_language_filters(docs_df))
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(collect_results(filtered_df, "doc_id", "text", "lang"), valid_rows)


def test_empty_training_set_identifies_no_language_and_keeps_all_rows(spark):
    empty_df = create_documents_df(spark, [], SCHEMA)
    docs_df = create_documents_df(spark, [(1, "some words")])
    filters = train_language_filters(empty_df)
    assert collect_results(
        identify_languages(docs_df, filters), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert collect_results(keep_known_languages(docs_df, filters), "doc_id") == [(1,)]
    assert collect_results(identify_languages(empty_df, filters), "score") == []


def test_held_out_sample_documents_are_identified_without_a_shuffle(spark):
    report_df = queries.document_languages(spark, get_sample_dir("sf0.01"))
    assert "Exchange" not in get_query_plan(report_df)
    labels = dict(read_sample_rows("doc_id", "lang", name="sf0.01"))
    actual = records(report_df)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in actual
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        >= 0.97
    )
