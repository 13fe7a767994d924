"""Document quality scoring with an additive model over text structure and repetition features.

The features use no word lists, so one model covers all languages, and its lookup tables can be inspected and plotted.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from fleetmuster.llm.additive import AdditiveModel
from fleetmuster.llm.arrays import reduce_segments
from fleetmuster.llm.sampling import sample_labelled_docs
from fleetmuster.llm.tasks import apply_text_scorer, iter_text_batches
from fleetmuster.llm.texts import (
    SPACE_BYTES,
    WORDLIKE,
    TextBatch,
    byte_class,
    count_hashes_per_text,
    hash_shingles,
)

MAX_TRAINING_ROWS = 60_000

_PUNCTUATION = ".,;:'\"()-"
_BYTE_RATIO_CLASSES = {
    "capitals": byte_class(string.ascii_uppercase.encode()),
    "digits": byte_class(string.digits.encode()),
    "white_space": byte_class(SPACE_BYTES),
    "punctuation": byte_class(_PUNCTUATION.encode()),
    "symbols": byte_class(
        ord(char) for char in string.punctuation if char not in _PUNCTUATION
    ),
    "beyond_ascii": byte_class(range(0x80, 0x100)),
}
_NON_NEWLINE = byte_class(set(range(256)) - set(b"\r\n"))
_SENTENCE_TERMINATORS = byte_class(b'.!?"')

FEATURES = (
    *_BYTE_RATIO_CLASSES,
    "log_words",
    "log_word_length",
    "log_longest_word",
    "short_words",
    "words_of_marks",
    "distinct_words",
    "commonest_word",
    "echoed_words",
    "distinct_pairs",
    "distinct_five_grams",
    "log_words_per_line",
    "distinct_lines",
    "finished_lines",
)


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Fit a quality model to `labels` (`doc_id`, `label`) on a stratified sample of at most `max_rows` documents.

    Features are extracted from the full texts on the executors, and only one feature row per id is collected. With no
    labelled documents, the model scores every text 0.5.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            batch = batch.drop_columns("text")
            yield pa.record_batch(
                [*batch.columns, *extract_text_features(texts).T],
                [*batch.column_names, *FEATURES],
            )

    sample = sample_labelled_docs(docs, labels, max_rows).select(
        "doc_id", "label", "weight", "text"
    )
    schema = ", ".join(
        [
            "doc_id long, label int, weight double",
            *(f"{name} double" for name in FEATURES),
        ]
    )
    deduplicated = (
        sample.mapInArrow(featurize, schema)
        .groupBy("doc_id")
        .agg(F.min(struct("*")).alias("row"))
    )
    table = deduplicated.select("row.*").toArrow().sort_by("doc_id")
    features = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return AdditiveModel.fit(
        features, table["label"].to_numpy(), table["weight"].to_numpy()
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace the `score` column with the predicted probability of label 1, without a shuffle.

    The score depends only on the text, so duplicate rows and null ids are scored normally. Null text is treated as
    empty, and all features of an empty text are 0. Empty input returns an empty DataFrame.
    """
    return docs.withColumn(
        "score",
        apply_text_scorer(lambda texts: model.predict(extract_text_features(texts))),
    )


def extract_text_features(texts: TextBatch) -> np.ndarray:
    """Return one row of `FEATURES` per text. Features without the `log_` prefix are ratios between 0 and 1."""
    words = texts.lower().words()
    lines = texts.words(_NON_NEWLINE)
    n_words = np.diff(words.offsets)
    hashes = words.hashes()
    remaining = words.remaining()

    def mean_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return reduce_segments(np.add, values, offsets, np.int64) / np.maximum(
            np.diff(offsets), 1
        )

    def distinct_ratio(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(count_hashes_per_text(values, offsets)[2]) / np.maximum(
            np.diff(offsets), 1
        )

    _, word_counts, count_offsets = count_hashes_per_text(hashes, words.offsets)
    features = {
        **{
            name: mean_per_text(texts.marks(lookup), texts.offsets)
            for name, lookup in _BYTE_RATIO_CLASSES.items()
        },
        "log_words": np.log1p(n_words),
        "log_word_length": np.log1p(mean_per_text(words.lengths, words.offsets)),
        "log_longest_word": np.log1p(
            reduce_segments(np.maximum, words.lengths, words.offsets)
        ),
        "short_words": mean_per_text(words.lengths <= 3, words.offsets),
        "words_of_marks": mean_per_text(
            ~texts.marks(WORDLIKE)[words.starts + words.lengths // 2], words.offsets
        ),
        "distinct_words": np.diff(count_offsets) / np.maximum(n_words, 1),
        "commonest_word": reduce_segments(np.maximum, word_counts, count_offsets)
        / np.maximum(n_words, 1),
        "echoed_words": mean_per_text(
            (hashes == np.roll(hashes, -1)) & (remaining > 1), words.offsets
        ),
        "distinct_pairs": distinct_ratio(
            hash_shingles(hashes, remaining, 2), words.offsets
        ),
        "distinct_five_grams": distinct_ratio(
            hash_shingles(hashes, remaining, 5), words.offsets
        ),
        "log_words_per_line": np.log1p(n_words / np.maximum(np.diff(lines.offsets), 1)),
        "distinct_lines": distinct_ratio(lines.hashes(), lines.offsets),
        "finished_lines": mean_per_text(
            texts.marks(_SENTENCE_TERMINATORS)[lines.starts + lines.lengths - 1],
            lines.offsets,
        ),
    }
    return np.column_stack([features[name] for name in FEATURES])
