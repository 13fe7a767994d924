"""Tests that packing preserves all tokens, respects capacity and uses a near-minimal number of sequences."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetmuster.llm.configurations import (
    solve_knapsack,
    plan_sequences,
    solve_lp_relaxation,
)
from fleetmuster.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from fleetmuster.llm.tokenizing import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_prose,
)


def build_histogram(capacity, counts):
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 24), st.integers(1, 20) | st.integers(1, 10**12), max_size=10
    )
)
def test_plan_packs_each_piece_exactly_once(counts):
    plan = plan_sequences(build_histogram(24, counts))
    packed_counts = Counter()
    for configuration, count in plan.items():
        assert count > 0 and 0 < sum(configuration) <= 24
        for length in configuration:
            packed_counts[length] += count
    assert packed_counts == counts


def test_lp_outperforms_best_fit_decreasing_on_its_worst_case():
    # The optimum is 9 sequences for every 11 that best-fit decreasing uses.
    demand = build_histogram(100, {51: 6000, 27: 6000, 26: 6000, 23: 12_000})
    assert 9000 <= round(solve_lp_relaxation(demand).total()) <= 9100
    assert 9000 <= plan_sequences(demand).total() <= 9100


def test_rounding_overhead_is_negligible_for_billions_of_pieces():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 200_000).astype(int) % 2048 + 1
    demand = np.bincount(lengths, minlength=2049) * 10**5
    assert plan_sequences(demand).total() <= 1.0002 * lengths.sum() * 10**5 / 2048


def test_knapsack_table_is_optimal():
    assert solve_knapsack(
        np.array([0, 0, 1.0, 1.8, 0, 0, 0, 0])
    ).tolist() == pytest.approx([0, 0, 1, 1.8, 2, 2.8, 3.6, 3.8])


def test_splits_only_oversized_documents_and_packs_contiguously(spark, scratch):
    rows = [(n, generate_prose(n, n % 150)) for n in range(400)] + EDGE_CASE_ROWS
    capacity = 256
    path = tokenizer_path("byte_bpe_50k.json")
    expected = []
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )

    packed_df = scratch.keep(
        pack_pieces(
            tokenize_into_pieces(create_documents_df(spark, rows), path, 0, capacity),
            capacity,
            scratch,
        )
    )
    pieces = packed_df.orderBy("offset").collect()
    sequences = {}
    assert sort_rows(tuple(piece[:5]) for piece in pieces) == sort_rows(expected)
    for piece in pieces:
        assert (
            4 * piece.offset
            == len(sequences.get(piece.sequence_id, b""))
            <= 4 * (capacity - piece.length)
        )
        sequences[piece.sequence_id] = sequences.get(piece.sequence_id, b"") + piece.ids
    assert len(sequences) <= 1.005 * sum(piece.length for piece in pieces) / capacity
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_empty_input_returns_no_pieces(spark, scratch):
    pieces = tokenize_into_pieces(
        create_documents_df(spark, []), tokenizer_path("byte_bpe_50k.json"), 0, 64
    )
    assert pack_pieces(pieces, 64, scratch).count() == 0


def test_rejects_pieces_with_oversized_or_null_length(spark, scratch):
    pieces = spark.createDataFrame(
        [(1, 0, 65), (2, 0, None), (3, 0, 4)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces, 64, scratch)
