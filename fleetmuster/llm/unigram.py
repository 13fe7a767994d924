"""Smoothed unigram language model, used as a baseline for the context-tree model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10

from fleetmuster.llm.tallies import (
    MAX_BROADCAST_KEYS,
    count_keys,
    sum_values_per_document,
)
from fleetmuster.llm.texts import TextBatch, WordSpans
from fleetmuster.sources.scratch import ScratchSpace

SMOOTHING = 0.1


def compute_unigram_scores(
    docs: DataFrame,
    train_filter: Column,
    scratch: ScratchSpace,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score all `docs` using token counts from the rows that match `train_filter`.

    Text is split on ASCII whitespace with A-Z lowercased, and an end token is appended. Empty or null text has only
    the end token. Returns one row per distinct `doc_id` (including null) and `text_key`, with `n_tokens`, `n_known`
    (tokens seen in training), `train_tokens`, and `log10_probability` under additive `SMOOTHING`.
    """
    counts = scratch.keep(count_keys(docs, train_filter, _tokens, "binary"))
    in_vocab = col("count") > 0
    train_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count_if(in_vocab)
    ).first()
    probability = (col("count") + SMOOTHING) / (
        train_tokens + SMOOTHING * (vocab_size + 1)
    )
    values = {"n_known": in_vocab.cast("long"), "log10_probability": log10(probability)}
    return sum_values_per_document(
        docs, _tokens, counts.withColumns(values), list(values), max_broadcast_keys
    ).select(
        "doc_id",
        "text_key",
        col("n_keys").alias("n_tokens"),
        col("n_known").cast("long"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        "log10_probability",
    )


def _tokens(texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
    """Split each text into words and append an empty string as its end token."""
    words = texts.lower().words()
    ends = words.offsets[1:]
    offsets = words.offsets + np.arange(len(words.offsets))
    starts = np.insert(words.starts, ends, texts.offsets[1:])
    lengths = np.insert(words.lengths, ends, 0)
    return (
        WordSpans(words.data, starts, lengths, offsets).strings().cast(pa.binary()),
        offsets,
    )
