"""Tests for the quality and toxicity models, evaluated on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fleetmuster.llm.additive import AdditiveModel
from fleetmuster.llm.convnet import ConvNet, hash_words
from fleetmuster.llm.quality import (
    FEATURES,
    fit_quality,
    score_quality,
    extract_text_features,
)
from fleetmuster.llm.sampling import sample_labelled_docs
from fleetmuster.llm.texts import TextBatch
from fleetmuster.llm.toxicity import (
    classify_toxicity,
    drop_toxic,
    fit_toxicity,
    flag_toxic,
    score_toxicity,
)
from tests.llm.corpus import (
    TOXIC_WORDS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_ids_and_texts,
    sort_rows,
    generate_toxic_prose,
    generate_prose,
)

EDGE_CASE_LABELS = [(None, 1), (9001, None), (9002, 7), (123_456, 0)]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def generate_low_quality_text(seed):
    """Generate prose degraded by symbol noise, uppercasing or repetition."""
    words = generate_prose(seed).split()
    return [" ### ".join(words), " ".join(words).upper(), " ".join(words[:3] * 30)][
        seed % 3
    ]


def collect_scores_by_text(scored_df):
    """Return scores keyed by text, asserting that identical texts get the same score."""
    scores = {}
    for row in scored_df.collect():
        assert 0 <= row.score <= 1
        assert scores.setdefault(row.text or "", row.score) == pytest.approx(
            row.score, abs=1e-6
        )
    return scores


def test_pairwise_interactions_are_needed_to_learn_xor():
    features = np.random.default_rng(0).random((6000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)

    def compute_accuracy(pairs):
        model = AdditiveModel.fit(features[:4000], labels[:4000], np.ones(4000), pairs)
        assert not pairs or (1, 3) in model.tables
        return np.mean((model.predict(features[4000:]) > 0.5) == labels[4000:])

    assert compute_accuracy(pairs=0) < 0.6 and compute_accuracy(pairs=1) > 0.93


def test_text_features_match_expected_values():
    features = extract_text_features(
        TextBatch.of(pa.array(["No no no ###\nIt is 42.", None]))
    )
    expected = {"digits": 2 / 22, "symbols": 3 / 22, "finished_lines": 0.5}
    expected |= {"commonest_word": 3 / 7, "echoed_words": 2 / 7}
    assert {
        name: features[0, FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not features[1].any()


def test_quality_model_classifies_held_out_documents(spark):
    rows = [
        (n, generate_prose(n, 30 + n % 90) if n % 4 else generate_low_quality_text(n))
        for n in range(600)
    ]
    docs = create_documents_df(spark, rows + EDGE_CASE_ROWS)
    model = fit_quality(
        docs,
        create_labels_df(
            spark, [(n, int(n % 4 > 0)) for n in range(400)] + EDGE_CASE_LABELS
        ),
    )
    scored_df = score_quality(docs, model)
    scores = collect_scores_by_text(scored_df)
    assert collect_ids_and_texts(scored_df) == sort_rows(rows + EDGE_CASE_ROWS)
    assert [scores[text] > 0.5 for _, text in rows[400:]] == [
        n % 4 > 0 for n in range(400, 600)
    ]


def test_toxicity_model_classifies_held_out_documents_without_truncation(
    spark, scratch
):
    rows = [
        (n, generate_prose(n) if n % 5 else generate_toxic_prose(n)) for n in range(700)
    ]
    toxic_tail_row = (8000, f"{LONG_TEXT} {generate_toxic_prose(8000)}")
    docs = create_documents_df(spark, [*rows, toxic_tail_row, *EDGE_CASE_ROWS])
    labels = [(n, int(n % 5 == 0)) for n in range(500)]
    labels = create_labels_df(spark, labels + EDGE_CASE_LABELS)
    model = fit_toxicity(docs, labels)
    scored_df = score_toxicity(docs, model)
    scores = collect_scores_by_text(scored_df)
    assert [scores[text] > 0.5 for _, text in [*rows[500:], toxic_tail_row]] == [
        n % 5 == 0 for n, _ in [*rows[500:], toxic_tail_row]
    ]

    filtered_df = drop_toxic(docs, model, labels, scratch)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_ids_and_texts(filtered_df) == sort_rows(
        r
        for r in rows + EDGE_CASE_ROWS
        if not set(TOXIC_WORDS) & set((r[1] or "").split())
    )


def test_convnet_learns_rare_toxic_words_from_few_labels():
    rng = random.Random(0)
    # The toxic words are synthetic strings of random letters. Each occurs in about three training texts.
    toxic_words = ["".join(rng.choices("cjqxyz", k=8)) for _ in range(60)]
    labels = (np.arange(1000) % 10 == 0).astype(int)
    texts = [
        generate_prose(n).split() + rng.sample(toxic_words, 6 * label)
        for n, label in enumerate(labels)
    ]
    texts = pa.array([" ".join(rng.sample(words, len(words))) for words in texts])
    model = ConvNet.fit(
        *hash_words(TextBatch.of(texts[:300])), labels[:300], np.ones(300)
    )
    flagged = model.predict(TextBatch.of(texts[300:])) >= 0.5
    toxic = labels[300:] == 1
    assert flagged[toxic].mean() >= 0.9 and flagged[~toxic].mean() <= 0.01


def test_thresholds_are_calibrated_per_language(spark):
    scores = {
        ("timid", 0): 0.105,
        ("timid", 1): 0.305,
        ("bold", 0): 0.705,
        ("bold", 1): 1.0,
        (None, 0): 0.0,
    }
    rows = [
        (100 * i + n, *group, scores[group])
        for i, group in enumerate(scores)
        for n in range(20)
    ]
    df = spark.createDataFrame(
        [*rows, (-1, "new", None, 0.6)],
        "doc_id long, lang string, label int, score double",
    )
    thresholds = classify_toxicity(df, df)
    assert dict(thresholds.collect()) == {"timid": 0.3, "bold": 0.71, "": 0.5}
    assert all(
        row.rejected == (row.label != 0) for row in flag_toxic(df, thresholds).collect()
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [(n, str(n)) for n in range(1000)]
    labels = create_labels_df(spark, [(n, int(n < 30)) for n in range(1000)])
    first, second = (
        set(
            sample_labelled_docs(
                create_documents_df(spark, rows, n), labels, 100
            ).collect()
        )
        for n in (1, 5)
    )
    assert (
        first == second
        and sum(row.label for row in first) == 30
        and 60 <= len(first) <= 80
    )
    assert {row.weight for row in first} == {1, 970 / 50}


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_no_documents_are_rejected_without_labels(spark, rows):
    docs = create_documents_df(spark, rows)
    labels = create_labels_df(spark, [])
    assert [
        row.score for row in score_quality(docs, fit_quality(docs, labels)).collect()
    ] == [0.5] * len(rows)
    assert [
        row.score < 0.5
        for row in score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    ] == [True] * len(rows)
