from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry.llm.batches import align_batches_to_groups
from lakeferry.llm.frames import most_frequent
from lakeferry.llm.hashing import PrefixHashes
from lakeferry.llm.ragged import RaggedArray, as_lists
from lakeferry.llm.words import lower_case_words
from lakeferry.sources.literals import create_local_dataframe


@settings(deadline=None)
@given(st.lists(st.integers(0, 6), max_size=40).map(sorted), st.integers(1, 7))
def test_aligned_batches_preserve_rows_without_splitting_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    aligned_batches = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, ["key"])
    ]
    assert [key for batch in aligned_batches for key in batch] == keys
    assert all(
        previous[-1] != current[0] for previous, current in pairwise(aligned_batches)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aB é\t\n\0", max_size=12).map(str.encode),
        min_size=1,
        max_size=8,
    )
)
def test_word_splitting_respects_row_boundaries_in_sliced_column(texts):
    words = lower_case_words(RaggedArray.of(pa.array(texts, pa.binary())[1:]))
    expected = [(text or b"").lower().split() for text in texts[1:]]
    assert as_lists(words.spellings.to_binary(), words.offsets).to_pylist() == expected


def test_rolling_hash_is_position_independent():
    hashes = PrefixHashes(np.tile(np.arange(7, dtype=np.uint8), 1000)).rolling(20)
    assert len(set(hashes[:7])) == 7 and (hashes[7:] == hashes[:-7]).all()


def test_most_frequent_respects_limit_without_splitting_ties(spark):
    counts_df = create_local_dataframe(spark, [(100,), (10,), (10,), (1,)], "n bigint")
    assert [most_frequent(counts_df, limit).count() for limit in range(5)] == [
        0,
        1,
        1,
        3,
        4,
    ]
