"""Tests for tokenization and for lossless round trips through grammar compression and the shard store."""

from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from fleetmuster.llm import tokenizing
from fleetmuster.llm.grammar import MIN_PAIR_FREQUENCY, Grammar
from fleetmuster.llm.texts import TextBatch
from fleetmuster.llm.token_shards import read_documents, read_span, write_token_shards
from fleetmuster.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_prose,
)

FRAGMENTS = [
    *"aZ9é.,!'  \n\t\r\x1c\u00a0\u0085\u1680\u2003\u2028\u3000\u0301Σ中",
    "'s",
    "'ll",
    "<|endoftext|>",
    " the",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
    | st.text(max_size=20),
    max_size=5,
)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(TextBatch.of(pa.array(texts, pa.string())))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "without word splitting"]
)
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    tokenizer = Tokenizer.from_file(
        tokenizer_path(name if name.endswith(".json") else "byte_bpe_50k.json")
    )
    if not name.endswith(".json"):
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=True, use_regex=False
        )
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_IDS", 2000)
    encoder = Encoder(tokenizer.to_str(), 7)

    @settings(deadline=None, max_examples=400)
    @given(TEXTS)
    def assert_encodings_match(texts):
        assert encode_texts(encoder, texts) == [
            [*tokenizer.encode(t, add_special_tokens=False).ids, 7] for t in texts
        ]

    assert_encodings_match()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=6), max_size=12),
    st.integers(1, 30),
    st.data(),
)
def test_deserialized_grammar_expands_any_span_to_original_ids(phrases, repeats, data):
    ids = [token_id for phrase in phrases for token_id in phrase * repeats]
    grammar = Grammar.from_bytes(Grammar.of(np.array(ids, np.uint32)).to_bytes())
    start, stop = (data.draw(st.integers(0, len(ids) + 2)) for _ in range(2))
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


def test_repetition_is_compressed_by_nested_rules():
    for ids in (np.tile(np.arange(50), 400), np.zeros(20_000)):
        grammar = Grammar.of(ids)
        assert len(grammar.to_bytes()) < 400 and grammar.lengths.max() > 1000


def test_repeated_passage_compresses_to_one_symbol_in_mostly_unique_input():
    passage = np.arange(500)
    unique_segments = np.split(np.arange(500, 400_500), MIN_PAIR_FREQUENCY)
    ids = np.concatenate(
        [part for segment in unique_segments for part in (passage, segment)]
    )
    grammar = Grammar.of(ids)
    assert len(
        grammar.sequence
    ) == 400_000 + MIN_PAIR_FREQUENCY and grammar.lengths.max() == len(passage)
    assert np.array_equal(grammar.expand(), ids)


@pytest.mark.parametrize("vocabulary", [2, 5, 300])
def test_remaining_pairs_are_below_min_pair_frequency(vocabulary):
    ids = np.random.default_rng(0).zipf(1.3, 100_000) % vocabulary
    grammar = Grammar.of(ids)
    pair_counts = Counter()
    last_position = {}
    for position, pair in enumerate(pairwise(grammar.sequence.tolist())):
        if last_position.get(pair) != position - 1:
            pair_counts[pair], last_position[pair] = pair_counts[pair] + 1, position
    assert max(pair_counts.values()) < MIN_PAIR_FREQUENCY and np.array_equal(
        grammar.expand(), ids
    )


def test_from_bytes_rejects_corrupted_input():
    serialized = Grammar.of(np.arange(100) % 7).to_bytes()
    for corrupted in (
        b"",
        b"XXXX" + serialized[4:],
        serialized[:-1],
        serialized + b"\0",
    ):
        with pytest.raises(ValueError):
            Grammar.from_bytes(corrupted)


def test_shards_store_all_documents_in_id_order_and_support_random_access(
    spark, tmp_path
):
    rows = [
        (i * 7 % 301, generate_prose(i, i % 60)) for i in range(301)
    ] + EDGE_CASE_ROWS
    path = tokenizer_path("word_bpe_49k.json")
    write_token_shards(
        create_documents_df(spark, rows),
        str(tmp_path),
        path,
        end_id=1,
        shard_tokens=1000,
    )

    stored_rows = read_documents(spark, str(tmp_path)).orderBy("start").collect()
    doc_tokens = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    tokenizer = Tokenizer.from_str(Path(path).read_text("utf-8"))
    assert sort_rows(doc_tokens) == sort_rows(
        (i, [*tokenizer.encode(text or "").ids, 1]) for i, text in rows
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in rows), key=lambda i: (i is not None, i or 0)
    )
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(len(ids) for _, ids in doc_tokens)
    )

    range_rows = (
        read_documents(spark, str(tmp_path), between=(40, 130))
        .orderBy("start")
        .collect()
    )
    assert range_rows == [
        row for row in stored_rows if row.doc_id is not None and 40 <= row.doc_id <= 130
    ]
    span_rows = read_span(spark, str(tmp_path), 1234, 5678).orderBy("start").collect()
    assert len(span_rows) > 2 and span_rows[0].start == 1234
    assert (
        b"".join(row.ids for row in span_rows)
        == b"".join(row.ids for row in stored_rows)[4 * 1234 : 4 * 5678]
    )


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_shards(
        create_documents_df(spark, []),
        str(tmp_path),
        tokenizer_path("word_bpe_49k.json"),
        end_id=1,
    )
    assert read_documents(spark, str(tmp_path)).count() == 0
