"""Language-model scoring with context-tree weighting: the bits needed to encode a text, given a training corpus.

Every byte context in the training texts is counted, so the tree grows with the corpus. It is partitioned by the three
most recent context bytes into subtrees that tasks weight independently. Only the levels above them are weighted on
the driver and broadcast, and those have fewer than 2**24 nodes regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftright

from fleetmuster.llm.tallies import (
    MAX_BROADCAST_KEYS,
    count_keys,
    sum_values_per_document,
)
from fleetmuster.llm.tasks import broadcast_by_value, rebatch_by_group
from fleetmuster.llm.texts import SPACE_BYTES, TextBatch, sliding_uint64
from fleetmuster.llm.weighting import Level, weight_levels, build_leaf_level
from fleetmuster.session import get_shuffle_parallelism
from fleetmuster.sources.scratch import ScratchSpace

# Context length in bytes. Each subtree has at most 256 ** (DEPTH - 2) distinct (context, byte) pairs.
DEPTH = 5
_SPLIT_DEPTH = 3
# Sentinel bytes that never occur in UTF-8.
_BEFORE_TEXT, _END_OF_TEXT = b"\xfe", b"\xff"
_TO_SPACES = bytes.maketrans(SPACE_BYTES, b" " * len(SPACE_BYTES))


def compute_context_tree_scores(
    docs: DataFrame,
    train_filter: Column,
    scratch: ScratchSpace,
    depth: int = DEPTH,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score all `docs` with a model trained on rows matching `train_filter`, using `depth` (3 to 6) context bytes.

    Each text is encoded as its ASCII-lowercased words, each followed by one space, and then an end marker. An empty
    or null text has only the end marker. Returns one row per distinct `doc_id` (including null) and `text_key`, with
    `n_bytes` encoded, `bits_per_byte` and `log10_probability`. With no training data, each byte costs eight bits.
    Other columns are ignored, and empty input produces empty output.
    """
    if not _SPLIT_DEPTH <= depth <= 6:
        raise ValueError(
            f"The depth must be from {_SPLIT_DEPTH} to 6 bytes, not {depth}."
        )
    extract_ngrams = partial(_encode_ngrams, depth)
    with ScratchSpace(docs.sparkSession, "contexts") as temp_scratch:
        ngram_counts_df = temp_scratch.keep(
            count_keys(docs, train_filter, extract_ngrams, "long")
        )
        subtrees_df = ngram_counts_df.repartition(
            get_shuffle_parallelism(docs.sparkSession),
            shiftright("key", _subtree_shift(depth)),
        )
        code_lengths_df = scratch.keep(
            _compute_code_lengths(subtrees_df.sortWithinPartitions("key"), depth)
        )
    return sum_values_per_document(
        docs, extract_ngrams, code_lengths_df, ["bits"], max_broadcast_keys
    ).select(
        "doc_id",
        "text_key",
        col("n_keys").alias("n_bytes"),
        (col("bits") / col("n_keys")).alias("bits_per_byte"),
        (-math.log10(2) * col("bits")).alias("log10_probability"),
    )


def _encode_ngrams(depth: int, texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
    """Pack each byte with its context into an integer: most recent context byte highest, the byte itself lowest."""
    data = texts.data.lower().translate(_TO_SPACES)
    bounds = texts.offsets.tolist()
    normalized = [
        _normalize_whitespace(data[start:stop]) + _END_OF_TEXT
        for start, stop in zip(bounds, bounds[1:], strict=False)
    ]
    padded = (_BEFORE_TEXT * depth).join([b"", *normalized])
    symbols = np.frombuffer(padded, np.uint8)[depth:]
    ngrams = sliding_uint64(padded)[:-depth].astype(np.int64)
    ngrams &= (1 << 8 * depth) - 1
    ngrams <<= 8
    ngrams |= symbols
    offsets = np.cumsum([0, *map(len, normalized)])
    padding_indices = (offsets[1:-1] + depth * np.arange(len(normalized) - 1))[
        :, None
    ] + np.arange(depth)
    return pa.array(np.delete(ngrams, padding_indices.ravel())), offsets


def _normalize_whitespace(text: bytes) -> bytes:
    text += b" "
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text.lstrip(b" ")


def _subtree_shift(depth: int) -> int:
    return 8 * (depth + 1 - _SPLIT_DEPTH)


def _compute_code_lengths(subtrees_df: DataFrame, depth: int) -> DataFrame:
    """Return `key`, `uses` and `bits` per n-gram. Weights subtrees twice: to build the top levels, then apply them."""
    height = depth + 1 - _SPLIT_DEPTH

    def iter_subtree_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rebatch_by_group(
            batches, lambda rows: rows["key"].to_numpy() >> _subtree_shift(depth)
        ):
            yield batch, *build_leaf_level(
                batch["key"].to_numpy(), batch["count"].to_numpy()
            )

    def summarize_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, leaf_level, _, _ in iter_subtree_batches(batches):
            parent_level = weight_levels(leaf_level, height)[0]
            yield pa.record_batch(
                [parent_level.nodes, *parent_level.counts, parent_level.log_children],
                ["node", "zeros", "ones", "below"],
            )

    by_node = subtrees_df.mapInArrow(
        summarize_subtrees, "node long, zeros double, ones double, below double"
    ).groupBy("node")
    nodes, *counts, log_children = (
        column.to_numpy() for column in by_node.sum("zeros", "ones", "below").toArrow()
    )
    top_path = weight_levels(
        Level(nodes, np.stack(counts), log_children), _SPLIT_DEPTH
    )[2]
    broadcast_top_path = broadcast_by_value(
        subtrees_df.sparkSession, (pd.Index(nodes), top_path)
    )

    def score_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node_index, top_path = broadcast_top_path.value
        for batch, leaf_level, leaf_indices, bits in iter_subtree_batches(batches):
            parent_level, ancestors, path = weight_levels(leaf_level, height)
            probabilities = (
                top_path.at(node_index.get_indexer(parent_level.nodes)[ancestors])
                .then(path)
                .mixed[bits, leaf_indices]
            )
            code_lengths = -np.log2(probabilities.reshape(-1, 8).prod(axis=1))
            yield pa.record_batch(
                [batch["key"], batch["uses"], code_lengths], ["key", "uses", "bits"]
            )

    return subtrees_df.mapInArrow(score_ngrams, "key long, uses long, bits double")
