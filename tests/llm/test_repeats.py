import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from lakeferry.llm import queries, repeats
from lakeferry.llm.repeats import find_duplicate_substrings, remove_duplicate_substrings
from lakeferry.llm.suffix_sort import rank_suffixes
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    collect_results,
    get_sample_dir,
    read_sample_rows,
)


def brute_force_repeat_removal(rows, width):
    """Yield each row's ID, byte length, removed spans and retained bytes using an index of all byte windows."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - width + 1):
            min_doc_id_by_window.setdefault(text[start : start + width], doc_id)
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1 if doc_id is not None else 0):
            if min_doc_id_by_window[text[start : start + width]] < doc_id:
                duplicate_mask[start : start + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def collect_removal_results(docs_df, *args, **kwargs):
    results = collect_results(
        find_duplicate_substrings(docs_df, *args, **kwargs),
        "doc_id",
        "n_bytes",
        "removed",
        "kept",
    )
    return [
        (doc_id, size, [tuple(span.values()) for span in spans], retained_bytes)
        for doc_id, size, spans, retained_bytes in results
    ]


def make_rows_with_repeats():
    passage = generate_text(1, 60)
    original = generate_text(2, 300)
    min_length_match = "".join(random.Random(3).choices("abcdefgh", k=50))
    return [
        *(
            (i, f"{generate_text(100 + i, 12)} {passage} {generate_text(200 + i, 12)}")
            for i in range(60)
        ),
        *((100 + i, replace_random_words(original, i, 5)) for i in range(10)),
        *((200 + i, original) for i in range(10)),
        (300, f"1{min_length_match}1"),
        (301, f"2{min_length_match}2"),
        (302, f"3{min_length_match[:49]}3"),
        (303, min_length_match[:25]),
        (304, min_length_match[25:]),
        (310, "ab" * 3000),
        (311, "c" + "ab" * 40 + "c" + "ab" * 24),
        (320, f"{generate_text(4, 30)} | {generate_text(4, 30)}"),
        *make_edge_case_rows(),
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.text("ab\0", max_size=150), st.integers(1, 40), st.integers(1, 3), st.booleans()
)
@example("aaaaaaa\0b\0", 3, 1, True)
def test_suffix_ranks_are_lexicographic_despite_hash_collisions(
    chars, width, group_count, force_collisions
):
    text = chars.encode()
    starts = np.arange(len(text))
    lengths = np.minimum(width, len(text) - starts)
    groups = starts % group_count
    keys = [
        (group, text[start : start + width]) for start, group in zip(starts, groups)
    ]
    # With hash base 1, all permutations of a string collide.
    options = {"base": 1} if force_collisions else {}
    ranks = rank_suffixes(
        np.frombuffer(text, np.uint8), starts, lengths, groups, **options
    )
    assert ranks.tolist() == [sorted(set(keys)).index(key) for key in keys]


@pytest.mark.parametrize(("width", "crowd"), [(50, 50_000), (50, 5), (13, 40)])
def test_removes_exactly_the_windows_seen_in_earlier_documents(
    spark, as_if_large, monkeypatch, width, crowd
):
    monkeypatch.setattr(repeats, "_ANCHORS_PER_BUCKET", 2000)
    monkeypatch.setattr(repeats, "_SEGMENTS_PER_SORT", 100)
    rows = make_rows_with_repeats()
    assert_same_rows(
        collect_removal_results(create_documents_df(spark, rows), width, crowd=crowd),
        brute_force_repeat_removal(rows, width),
    )


def test_removes_overlapping_duplicates_with_binary_alphabet(spark):
    rng = random.Random(5)
    rows = [
        (i // 2, "".join(rng.choices("ab", k=rng.randrange(120)))) for i in range(150)
    ]
    assert_same_rows(
        collect_removal_results(create_documents_df(spark, rows), 14, crowd=100),
        brute_force_repeat_removal(rows, 14),
    )


def test_deduplication_preserves_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = "-".join(map(str, range(30)))
    rows = [(1, f"ä{passage}é"), (2, f"start Ť{passage}è end"), (3, f" {passage}\n")]
    rows += [(4, None), (5, ""), (None, passage)]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = remove_duplicate_substrings(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_results(deduplicated_df, "doc_id", "text"),
        [rows[0], (2, "start Ťè end"), *rows[3:]],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_removal_results(create_documents_df(spark, [])) == []


def test_repeated_passages_report_on_sample_documents(spark):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeat_removal(
            read_sample_rows(), 50
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, get_sample_dir()), expected)
