"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmuster.llm import near_dedup
from fleetmuster.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from fleetmuster.llm.probminhash import ShingleBags, find_spanning_edges
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_ids_and_texts,
    sort_rows,
    generate_prose,
    words,
)


def compute_shingle_weights(text, size=5):
    tokens = (text or "").encode().lower().split()
    shingles = Counter(
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    )
    return {shingle: 1 + math.log(count) for shingle, count in shingles.items()}


def probability_jaccard(first, second):
    return sum(
        1
        / sum(
            max(first.get(j, 0) / first[i], second.get(j, 0) / second[i])
            for j in first.keys() | second.keys()
        )
        for i in first.keys() & second.keys()
    )


def find_connected_components(nodes, edges):
    components = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(components[node] for node in edge)
        components = {
            node: low if label == high else label for node, label in components.items()
        }
    return components


def cluster_by_brute_force(texts, size=5, threshold=0.8):
    bags = {key: compute_shingle_weights(text, size) for key, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(bags, 2)
        if probability_jaccard(bags[a], bags[b]) >= threshold - 1e-9
    ]
    return find_connected_components(bags, edges)


def apply_random_edits(tokens, seed, num_edits):
    rng, tokens = random.Random(seed), list(tokens)
    for edit in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{seed}x{edit}"
    return " ".join(tokens)


@pytest.fixture(scope="module")
def tangled():
    """Return texts and their expected clusters.

    Covers copies at varying edit distances, a transitive chain, repetitive texts, and texts sharing a long passage.
    """
    chain = words("chain", 90)
    passage = words("passage", 24)
    texts = [
        apply_random_edits(words(group, 60), 100 * group + n, n % 4)
        for group in range(4)
        for n in range(10)
    ]
    texts += [" ".join(chain[start : start + 45]) for start in range(0, 45, 3)]
    texts += [" ".join(passage + words(f"tail{n}", 1 + n % 7)) for n in range(40)]
    texts += ["la " * n + "di " * 20 for n in (2, 6, 9, 200)] + [
        "ONE two",
        "one\ntwo",
        "one three",
    ]
    texts = dict(enumerate(texts))
    return texts, cluster_by_brute_force(texts)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_clusters_match_brute_force_at_any_tile_size(
    spark, scratch, tangled, block_bytes
):
    texts, expected = tangled
    config = SimilarityConfig(bands=24, rows_per_band=3, block_bytes=block_bytes)
    actual = near_duplicates(
        create_documents_df(spark, list(texts.items())), scratch, config
    ).collect()
    assert 20 < len(set(expected.values())) < 80
    assert sort_rows(map(tuple, actual)) == sort_rows(
        (i, label, i == label) for i, label in expected.items()
    )


def test_keeps_edge_case_rows_and_deduplicates_large_clusters(spark, scratch):
    original = words("original", 200)
    duplicates = [(n, apply_random_edits(original, n, n % 2)) for n in range(1500)] + [
        (9999, LONG_TEXT + " and more")
    ]
    docs = create_documents_df(spark, duplicates + EDGE_CASE_ROWS)
    deduped_df = drop_near_duplicates(
        docs, scratch, SimilarityConfig(block_bytes=100_000)
    )
    assert deduped_df.dtypes == docs.dtypes
    assert collect_ids_and_texts(deduped_df) == sort_rows(
        duplicates[:1] + EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(spark, scratch):
    assert near_duplicates(create_documents_df(spark, []), scratch).count() == 0


def test_signatures_estimate_weighted_similarity_and_are_batch_independent():
    texts = ["a " * 400 + "b c d", "a b c d e", "a " * 3 + "b " * 90 + "f", "g"]
    signatures = ShingleBags.of_column(pa.array(texts), 1).signatures(4096)
    for first, second in combinations(range(4), 2):
        exact = probability_jaccard(
            compute_shingle_weights(texts[first], 1),
            compute_shingle_weights(texts[second], 1),
        )
        assert np.mean(signatures[first] == signatures[second]) == pytest.approx(
            exact, abs=0.03
        )
    large_batch = ShingleBags.of_column(
        pa.array([" ".join(map(str, range(20_000))), texts[1]]), 1
    )
    assert (large_batch.signatures(4096)[1] == signatures[1]).all()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("abcde", max_size=14).map(" ".join), min_size=1, max_size=9),
    st.sampled_from([0.5, 0.8, 1]),
)
def test_spanning_edges_are_minimal_and_connect_every_cluster(texts, threshold):
    edges = list(
        find_spanning_edges(
            ShingleBags.of_column(pa.array(texts), 1), np.arange(len(texts)), threshold
        )
    )
    expected = cluster_by_brute_force(dict(enumerate(texts)), 1, threshold)
    assert find_connected_components(range(len(texts)), edges) == expected
    assert len(edges) == len(texts) - len(set(expected.values()))


def test_large_cluster_of_short_texts_is_verified_in_multiple_tiles(
    spark, scratch, monkeypatch
):
    original_verify = near_dedup._verified
    tile_sizes = []

    def record_tile_sizes(tiles, *args):
        tile_sizes.extend(size for _, size in tiles.groupBy("tile").count().collect())
        return original_verify(tiles, *args)

    monkeypatch.setattr(near_dedup, "_verified", record_tile_sizes)
    duplicates = [
        (doc_id, f"{generate_prose('short', 40)} copy{doc_id}")
        for doc_id in range(1500)
    ]
    # Shares LSH buckets with the duplicates but falls just below the threshold, so it must be compared with each one.
    near_miss = (2000, f"{generate_prose('short', 40)} {generate_prose('tail', 10)}")
    actual = near_duplicates(
        create_documents_df(spark, [*duplicates, near_miss]), scratch
    ).collect()
    assert Counter(row.class_id for row in actual) == {0: 1500, 2000: 1}
    assert (
        sum(tile_sizes) > 2 * len(duplicates)
        and max(tile_sizes) < 3 * near_dedup.TEXTS_PER_BLOCK
    )
