"""Tests for the array helpers against plain Python reference implementations."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmuster.llm.arrays import iter_chunk_slices
from fleetmuster.llm.tasks import rebatch_by_group
from fleetmuster.llm.texts import (
    WORDLIKE,
    TextBatch,
    count_hashes_per_text,
    hash_shingles,
)

TEXTS = st.lists(
    st.none() | st.text("aAbé\0 \n.", max_size=40) | st.text(max_size=30), max_size=8
)


@settings(deadline=None)
@given(TEXTS)
def test_words_match_regex_and_share_hash_only_if_equal(texts):
    words = (
        TextBatch.of(pa.array(["skipped", *texts], pa.string())[1:])
        .lower()
        .words(WORDLIKE)
    )
    expected = [
        re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
        for text in texts
    ]
    actual = words.strings().to_pylist()
    assert [actual[start:stop] for start, stop in pairwise(words.offsets)] == expected
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes(), strict=True)))
    )


@settings(deadline=None)
@given(TEXTS)
def test_shingles_do_not_cross_text_boundaries(texts):
    words = TextBatch.of(pa.array(texts, pa.string())).words()
    _, counts, offsets = count_hashes_per_text(
        hash_shingles(words.hashes(), words.remaining(), 2), words.offsets
    )
    for text, (start, stop) in zip(texts, pairwise(offsets), strict=True):
        tokens = (text or "").encode().split()
        expected = Counter(tuple(tokens[i : i + 2]) for i in range(len(tokens)))
        assert sorted(counts[start:stop]) == sorted(expected.values())


def test_chunk_slices_cover_input_and_split_at_size_limit():
    assert [
        (s.start, s.stop) for s in iter_chunk_slices(np.array([3, 3, 9, 1, 0, 5]), 6)
    ] == [(0, 2), (2, 3), (3, 6)]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_no_group_spans_two_batches(keys, batch_size):
    rows = pa.record_batch({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        rows[start : start + batch_size]
        for start in range(0, len(rows) + 1, batch_size)
    ]
    rebatched = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(batches, lambda batch: batch["key"].to_numpy())
    ]
    assert sum(rebatched, []) == sorted(keys)
    assert all(previous[-1] < current[0] for previous, current in pairwise(rebatched))
