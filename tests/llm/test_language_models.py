"""Tests that the context-tree and unigram language models match pure-Python reference implementations."""

import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from fleetmuster.llm.context_tree import compute_context_tree_scores
from fleetmuster.llm.tallies import top_keys_condition
from fleetmuster.llm.unigram import compute_unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_prose,
)


def is_training_doc(doc_id):
    return doc_id is not None and doc_id % 4 != 0


def tokenize(text):
    return (text or "").encode().lower().split()


def iter_bit_contexts(text, depth):
    """Yield (preceding bits in the byte, preceding `depth` bytes in reverse order, bit) for each encoded bit."""
    encoded = (
        b"\xfe" * depth + b"".join(word + b" " for word in tokenize(text)) + b"\xff"
    )
    for pos in range(depth, len(encoded)):
        bits = f"{encoded[pos]:08b}"
        yield from (
            (bits[:bit_pos], encoded[pos - depth : pos][::-1], int(bits[bit_pos]))
            for bit_pos in range(8)
        )


def build_weighted_scorer(texts, depth):
    """Build a scorer where a bit's probability is the ratio of the tree's weighted probability with and without it."""
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for prefix, context, bit in (
        observation for text in texts for observation in iter_bit_contexts(text, depth)
    ):
        for length in range(depth + 1):
            counts[prefix, context[:length]][bit] += 1
            children[prefix, context[:length]].add(context[: length + 1])

    @cache
    def log_weighted(prefix, node, context=None, bit=None):
        zeros, ones = (
            count + (bit == value) for value, count in enumerate(counts[prefix, node])
        )
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(node) == depth:
            return log_kt
        path_child = context and context[: len(node) + 1]
        log_children = sum(
            log_weighted(prefix, child)
            for child in children[prefix, node] - {path_child}
        )
        log_children += (
            log_weighted(prefix, path_child, context, bit) if path_child else 0
        )
        return (
            max(log_kt, log_children)
            + math.log1p(math.exp(-abs(log_kt - log_children)))
            - math.log(2)
        )

    def score(text):
        log_probs = (
            log_weighted(p, b"", *obs) - log_weighted(p, b"")
            for p, *obs in iter_bit_contexts(text, depth)
        )
        return sum(log_probs) / math.log(10)

    return score


def assert_close(actual, expected):
    actual, expected = sort_rows(map(tuple, actual)), sort_rows(expected)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-7
    )


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(3, 10**6), (5, 40), (6, 0)])
def test_context_tree_scores_match_reference(spark, scratch, depth, broadcast_keys):
    rows = [(n, generate_prose(n, 12)) for n in range(24)] + [
        row for row in EDGE_CASE_ROWS if len(row[1] or "") < 5000
    ]
    score = build_weighted_scorer(
        [text for doc_id, text in rows if is_training_doc(doc_id)], depth
    )
    scored_df = compute_context_tree_scores(
        create_documents_df(spark, rows),
        col("doc_id") % 4 != 0,
        scratch,
        depth,
        broadcast_keys,
    )
    assert_close(
        scored_df.select("doc_id", "n_bytes", "log10_probability").collect(),
        [
            (doc_id, sum(len(word) + 1 for word in tokenize(text)) + 1, score(text))
            for doc_id, text in set(rows)
        ],
    )


def test_held_out_prose_has_fewer_bits_per_byte_than_reversed_prose(spark, scratch):
    rows = [*EDGE_CASE_ROWS, (4, generate_prose(4)), (8, generate_prose(4)[::-1])]
    scored_df = compute_context_tree_scores(
        create_documents_df(spark, rows), col("doc_id") % 4 != 0, scratch
    )
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scored_df.collect()}
    assert bits_per_byte[4] < 2.5 and bits_per_byte[9006] < 2.5 and bits_per_byte[8] > 6


@pytest.mark.parametrize("broadcast_keys", [10**6, 20])
def test_unigram_scores_match_reference(spark, scratch, broadcast_keys):
    rows = [
        (n, generate_prose(n, 30) + f" only{n}") for n in range(60)
    ] + EDGE_CASE_ROWS
    counts = Counter(
        token
        for doc_id, text in rows
        if is_training_doc(doc_id)
        for token in [*tokenize(text), None]
    )
    expected = []
    for doc_id, text in set(rows):
        token_counts = [counts[token] for token in [*tokenize(text), None]]
        log_denominator = math.log10(counts.total() + 0.1 * (len(counts) + 1))
        score = sum(math.log10(count + 0.1) - log_denominator for count in token_counts)
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                score,
            )
        )
    scored_df = compute_unigram_scores(
        create_documents_df(spark, rows),
        col("doc_id") % 4 != 0,
        scratch,
        broadcast_keys,
    )
    assert_close(scored_df.drop("text_key").collect(), expected)


@pytest.mark.parametrize("rows", [[], [(1, "ab c")]])
def test_empty_training_set(spark, scratch, rows):
    docs = create_documents_df(spark, rows)
    train_filter = lit(None).cast("boolean")
    tree_df = compute_context_tree_scores(docs, train_filter, scratch)
    unigram_df = compute_unigram_scores(docs, train_filter, scratch)
    assert [row.bits_per_byte for row in tree_df.collect()] == pytest.approx(
        [8] * len(rows)
    )
    assert [
        (row.n_tokens, row.n_known, row.train_tokens) for row in unigram_df.collect()
    ] == [(3, 0, 0)] * len(rows)


@pytest.mark.parametrize(
    ("limit", "uses"), [(3, []), (4, [1000]), (5, [1000, 100]), (6, [1000, 100, 1])]
)
def test_broadcast_limit_accounts_for_length_of_frequent_keys(spark, limit, uses):
    df = spark.createDataFrame(
        [(b"x" * 200, 1000), (b"often", 100), (b"once", 1)], "key binary, uses long"
    )
    assert (
        sorted(
            (row.uses for row in df.filter(top_keys_condition(df, limit)).collect()),
            reverse=True,
        )
        == uses
    )
