"""Document toxicity scoring with a small convolutional network and per-language thresholds.

The score depends only on the text. The language only determines the rejection threshold, because the model is less
confident in languages with few training examples.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    min_by,
    octet_length,
    sequence,
    struct,
    when,
)

from fleetmuster.llm.arrays import lengths_to_offsets, reduce_segments
from fleetmuster.llm.bloom import without
from fleetmuster.llm.convnet import ROWS_PER_WORD, ConvNet, hash_words
from fleetmuster.llm.sampling import get_valid_labels, sample_labelled_docs
from fleetmuster.llm.tasks import (
    doc_id,
    apply_text_scorer,
    broadcast_by_value,
    text_key,
    iter_text_batches,
)
from fleetmuster.llm.texts import hash_shingles
from fleetmuster.operators.joins import lookup_join
from fleetmuster.sources.scratch import ScratchSpace

MAX_TRAINING_ROWS = 8_000
MAX_TRAINING_BYTES = 24 << 20
DEFAULT_THRESHOLD = 0.5
# Thresholds are multiples of 1 / _SCORE_BINS.
_SCORE_BINS = 100
# Regularisation: a language's threshold must avoid one misclassification per 0.1 it deviates from the default.
_ERRORS_PER_SHIFT = 10


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ConvNet:
    """Train on `labels` (`doc_id`, `label`), using a sample of at most `max_rows` ids and `max_bytes` of text.

    Texts come from `sample_labelled_docs` and are not truncated. Exact and near duplicates share the weight of one
    example, so the model does not mistake their wording for toxicity. Without toxic examples, all scores are below 0.5.
    """
    with ScratchSpace(docs.sparkSession, "toxicity-sample") as scratch:
        sample = sample_labelled_docs(docs, labels, max_rows).withColumn(
            "bytes", octet_length("text") + 1
        )
        sample = scratch.keep(sample.filter(col("bytes") <= max_bytes))
        sizes = (
            sample.groupBy("draw")
            .agg(F.sum("bytes").alias("bytes"))
            .toArrow()
            .sort_by("draw")
        )
        max_draw = (
            sizes["draw"]
            .to_numpy()[sizes["bytes"].to_numpy().cumsum() <= max_bytes]
            .max(initial=-1.0)
        )
        examples = (
            sample.filter(col("draw") <= float(max_draw))
            .select("draw", "text", "label")
            .toArrow()
        )
    examples = examples.sort_by([("draw", "ascending"), ("text", "ascending")])
    labels, (features, offsets, minhashes) = examples[
        "label"
    ].to_numpy(), _encode_examples(examples)
    _, group_ids, group_sizes = np.unique(
        minhashes + labels.astype(np.uint64), return_inverse=True, return_counts=True
    )
    return ConvNet.fit(features, offsets, labels, 1 / group_sizes[group_ids])


def score_toxicity(docs: DataFrame, model: ConvNet) -> DataFrame:
    """Add or replace the toxicity `score` column, ranging from 0 to 1, without a shuffle.

    Duplicate rows and null ids are scored normally. Null text is treated as empty and scored as a text with no words.
    Empty input produces empty output.
    """
    broadcast_model = broadcast_by_value(docs.sparkSession, model)
    return docs.withColumn(
        "score", apply_text_scorer(lambda texts: broadcast_model.value.predict(texts))
    )


def classify_toxicity(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `score` `threshold` per `lang` that minimises misclassifications on all labelled rows of `scored`.

    A null language is treated as an empty string. Languages with few labels stay close to the default threshold.
    """
    score_bin = least(floor(col("score") * _SCORE_BINS), lit(_SCORE_BINS - 1)).alias(
        "grade"
    )
    histogram = (
        scored.select(doc_id(), _lang_or_empty(), score_bin)
        .join(get_valid_labels(labels), "doc_id")
        .groupBy("lang", "grade", "label")
        .count()
    )
    is_misclassified = (col("grade") >= col("cut")) != (col("label") == 1)
    threshold = col("cut") / _SCORE_BINS
    cost = col("errors") + _ERRORS_PER_SHIFT * F.abs(threshold - DEFAULT_THRESHOLD)
    return (
        histogram.withColumn("cut", explode(sequence(lit(1), lit(_SCORE_BINS - 1))))
        .groupBy("lang", "cut")
        .agg(F.sum(when(is_misclassified, col("count")).otherwise(0)).alias("errors"))
        .groupBy("lang")
        .agg(min_by(threshold, struct(cost, "cut")).alias("threshold"))
    )


def flag_toxic(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add or replace the `threshold` column and the `rejected` flag on `scored`.

    Languages missing from `thresholds` use the default threshold.
    """
    nested = scored.drop("threshold", "rejected").select(
        struct("*").alias("row"), _lang_or_empty()
    )
    return (
        lookup_join(nested, thresholds, "lang")
        .select(
            "row.*", coalesce("threshold", lit(DEFAULT_THRESHOLD)).alias("threshold")
        )
        .withColumn("rejected", col("score") >= col("threshold"))
    )


def judge_toxicity(
    docs: DataFrame, model: ConvNet, labels: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Materialise the scores of `docs` in `scratch`, calibrate thresholds on the labelled rows, and flag all rows.

    Returns each row's `doc_id`, `text_key`, `lang`, `score`, `threshold` and `rejected`.
    """
    scored = scratch.keep(
        score_toxicity(docs, model).select(
            doc_id(), text_key(), _lang_or_empty(), "score"
        )
    )
    return flag_toxic(scored, scratch.keep(classify_toxicity(scored, labels)))


def drop_toxic(
    docs: DataFrame, model: ConvNet, labels: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Filter out the rows of `docs` that `judge_toxicity` rejects, leaving all columns unchanged."""
    rejected = judge_toxicity(docs, model, labels, scratch).filter("rejected")
    return without(
        docs,
        rejected,
        {"doc_id": doc_id(), "text_key": text_key(), "lang": _lang_or_empty()},
        scratch,
    )


def _lang_or_empty() -> Column:
    return coalesce(col("lang").cast("string"), lit("")).alias("lang")


def _encode_examples(examples: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the `hash_words` features of all examples, their offsets, and a MinHash per text to group duplicates."""
    features, sizes, minhashes = bytearray(), [], []
    for _, texts in iter_text_batches(examples.to_batches()):
        (hashed, offsets), words = hash_words(texts), texts.words()
        features += hashed.tobytes()
        sizes.extend(np.diff(offsets))
        minhashes.extend(
            reduce_segments(
                np.minimum,
                hash_shingles(words.hashes(), words.remaining(), 5),
                words.offsets,
            )
        )
    return (
        np.frombuffer(features, np.int32).reshape(-1, ROWS_PER_WORD),
        lengths_to_offsets(sizes),
        np.array(minhashes, np.uint64),
    )
