import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeferry.llm import queries, words
from lakeferry.llm.license_templates import TEMPLATES, Template
from lakeferry.llm.licenses import scan_licenses
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_results,
    read_sample_rows,
)

PHRASES = {
    (b"mit", b"license"): "mit",
    (b"apache", b"license"): "apache",
    (b"general", b"public", b"license"): "gpl",
}

# Synthetic license text for these tests.
LICENSE_TEXT = "anyone may copy bend and fold this work as long as the ferry is named in every single copy made"


def brute_force_phrase_matches(doc_id, text):
    tokens = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    matches = [
        (start, label)
        for start in range(len(tokens))
        for phrase, label in PHRASES.items()
        if tuple(tokens[start : start + len(phrase)]) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def brute_force_max_similarity(tokens, template_tokens):
    """Return the highest longest-common-subsequence similarity between any token span and the template."""
    best = 0
    for start in range(len(tokens)):
        row = [0] * (len(template_tokens) + 1)
        for span_length, token in enumerate(tokens[start:], 1):
            prev_row, row = row, [0]
            for i, template_token in enumerate(template_tokens):
                row.append(
                    prev_row[i] + 1
                    if token == template_token
                    else max(row[-1], prev_row[i + 1])
                )
            best = max(best, row[-1] / max(span_length, len(template_tokens)))
    return best


def collect_matched_spans(spark, texts, templates=(Template("ferry", LICENSE_TEXT),)):
    results = sorted(
        collect_results(
            scan_licenses(create_documents_df(spark, enumerate(texts)), templates),
            "doc_id",
            "licenses",
        )
    )
    return [
        [(span["first_word"], span["last_word"], span["similarity"]) for span in spans]
        for _, spans in results
    ]


def test_report_counts_all_baseline_phrase_occurrences(spark, tmp_path):
    texts = [
        "MIT license mit LICENSE, (MIT-License)",
        "mit",
        "license",
        "limit license; mit licenses; mité license; mit license",
        "general general public license_apache\nlicense",
        "general public",
        "mit license " * 3000,
        "Licensed under CC BY-NC 4.0. All rights reserved. GNU Lesser General Public License",
    ]
    input_rows = [
        *read_sample_rows(),
        *enumerate(texts, 5000),
        (5000, texts[0]),
        (5000, texts[4]),
        (None, texts[0]),
        *make_edge_case_rows(),
    ]
    pq.write_table(
        pa.table(list(zip(*input_rows)), names=["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    actual = rows(queries.document_licenses(spark, str(tmp_path)))
    assert_same_rows(
        [row[:6] for row in actual],
        [brute_force_phrase_matches(*row) for row in input_rows],
    )
    assert all(
        set(base_labels.split(",")) - {""} <= set(labels.split(","))
        for *_, base_labels, labels, _ in actual
    )
    assert all(score == bool(labels) for *_, labels, score in actual)
    assert [row[6] for row in actual if row[0] == 5007] == [
        "cc-by-nc,gpl,lgpl,proprietary"
    ]


def test_matches_edited_licenses_across_adjacent_diagonals(spark, as_if_large):
    tokens = LICENSE_TEXT.split()
    texts = [
        f"{generate_text(1, 10)} {LICENSE_TEXT.upper()} {generate_text(2, 10)} {LICENSE_TEXT}",
        LICENSE_TEXT.replace("this work", "this fine old work"),
        LICENSE_TEXT.replace(" the ferry", " ferry").replace("bend", "twist"),
        " ".join(tokens[:10]),
        " ".join(tokens[10:] + tokens[:10]),
        " ".join([*tokens[:10], generate_text(3, 30), *tokens[10:]]),
        None,
    ]
    expected = [
        [(10, 29, 1.0), (40, 59, 1.0)],
        [(0, 21, 20 / 22)],
        [(0, 18, 18 / 20)],
        [],
        [],
        [],
        [],
    ]
    assert collect_matched_spans(spark, texts) == expected


def test_similarity_includes_matching_tokens_outside_seed_hits(spark):
    text = "This is gratis and unencumbered software released into the public domain"
    assert collect_matched_spans(spark, [text, f"{text} {text}"], TEMPLATES) == [
        [(0, 10, 10 / 11)],
        [(0, 10, 10 / 11), (11, 21, 10 / 11)],
    ]


@pytest.mark.parametrize("length", [5, 20])
def test_matches_all_variants_meeting_similarity_threshold(spark, length):
    rng = random.Random(length)
    template_tokens = LICENSE_TEXT.split()[:length]
    variants = []
    for _ in range(600):
        tokens = list(template_tokens)
        for _ in range(rng.randint(1, 2 * length // 5)):
            i = rng.randrange(len(tokens))
            tokens[i : i + 1] = rng.choice(
                [[], ["other"], [tokens[i], rng.choice(template_tokens)]]
            )
        variants.append(
            ["before"] * rng.randrange(8) + tokens + ["after"] * rng.randrange(8)
        )
    actual = collect_matched_spans(
        spark, map(" ".join, variants), [Template("ferry", " ".join(template_tokens))]
    )
    expected = [
        (
            best
            if (best := brute_force_max_similarity(tokens, template_tokens)) >= 0.8
            else None
        )
        for tokens in variants
    ]
    assert [
        max((similarity for *_, similarity in spans), default=None) for spans in actual
    ] == expected


def test_hash_collision_candidates_fail_verification(spark, monkeypatch):
    monkeypatch.setattr(words, "mixed", lambda hashes: hashes * 0 + 1)
    actual = collect_matched_spans(
        spark,
        ["one two three", "a ferry license"],
        [Template("ferry", "ferry license")],
    )
    assert actual == [[], [(1, 2, 1.0)]]


def test_empty_input_returns_no_rows_and_template_without_words_raises(spark):
    assert collect_matched_spans(spark, []) == []
    with pytest.raises(ValueError):
        collect_matched_spans(spark, [], [Template("none", "...")])
