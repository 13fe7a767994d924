"""Corpus-wide counts of keys, such as words or byte contexts, and per-document sums of their associated values.

The key table grows with the corpus and stays distributed. The most frequent keys, up to a fixed limit, are broadcast
for a map-side lookup. The remaining keys are joined, and none of them is frequent enough to skew the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    octet_length,
    posexplode_outer,
    struct,
    when,
)

from fleetmuster.llm.arrays import reduce_segments
from fleetmuster.llm.tasks import doc_id, text, text_key, iter_text_batches
from fleetmuster.llm.texts import TextBatch

MAX_BROADCAST_KEYS = 1_000_000
# Longer keys count as multiple entries, so the broadcast size is also bounded in bytes.
_KEY_BYTES = 64
# A task merges its buffered counts once they exceed this limit, and flushes them if the buffer is still over half full.
_MAX_BUFFERED_COUNTS = 1_500_000

# Returns the flattened keys of a batch of texts, and each text's offset into them.
KeyExtractor = Callable[[TextBatch], tuple[pa.Array, np.ndarray]]


def count_keys(
    docs: DataFrame, is_training: Column, extract_keys: KeyExtractor, key_type: str
) -> DataFrame:
    """Count occurrences of each `key` in all `docs` (`uses`) and in those where `is_training` is true (`count`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch, texts in iter_text_batches(batches):
            keys, offsets = extract_keys(texts)
            buffer.append(
                _sum_by_key(
                    keys,
                    None,
                    np.repeat(batch["learns"].to_numpy(False), np.diff(offsets)),
                )
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                buffer = [_sum_by_key(*pa.concat_batches(buffer).columns)]
                if len(buffer[0]) > _MAX_BUFFERED_COUNTS // 2:
                    yield buffer.pop()
        if buffer:
            yield _sum_by_key(*pa.concat_batches(buffer).columns)

    return (
        docs.select(text(), coalesce(is_training, lit(False)).alias("learns"))
        .mapInArrow(count_partition, f"key {key_type}, uses long, count long")
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"), F.sum("count").alias("count"))
    )


def sum_values_per_document(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    key_table: DataFrame,
    value_cols: Sequence[str],
    max_broadcast_keys: int,
) -> DataFrame:
    """Return `n_keys` and the sum of each of `value_cols` over the text's keys, per distinct `doc_id` and `text_key`.

    `key_table` must be materialized and have a row with `uses` and `value_cols` for every `key` in `docs`.
    """
    is_frequent = top_keys_condition(key_table, max_broadcast_keys)
    frequent = (
        key_table.where(is_frequent)
        .select("key", *[col(name).cast("double") for name in value_cols])
        .toArrow()
    )
    # The trailing zero in each array is the default for keys missing from the broadcast (index -1).
    value_arrays = [np.append(frequent[name].to_numpy(), 0.0) for name in value_cols]
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(frequent["key"].to_numpy()), value_arrays)
    )

    def sum_broadcast_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index, value_arrays = broadcast_lookup.value
        for batch, texts in iter_text_batches(batches):
            keys, offsets = extract_keys(texts)
            encoded = keys.dictionary_encode()
            positions, codes = index.get_indexer(
                encoded.dictionary.to_numpy(False)
            ), encoded.indices.to_numpy().astype(int)
            sums = [
                reduce_segments(np.add, values[positions].take(codes), offsets)
                for values in value_arrays
            ]
            unmatched = np.flatnonzero((positions < 0).take(codes))
            rare_keys = pa.ListArray.from_arrays(
                np.searchsorted(unmatched, offsets), keys.take(unmatched)
            )
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    batch["text_key"],
                    np.diff(offsets),
                    rare_keys,
                    *sums,
                ],
                ["doc_id", "text_key", "n_keys", "rare", *value_cols],
            )

    fields = f"doc_id long, text_key long, n_keys long, rare array<{dict(key_table.dtypes)['key']}>"
    partial_sums = docs.select(doc_id(), text_key(), text()).mapInArrow(
        sum_broadcast_values,
        ", ".join([fields, *(f"{name} double" for name in value_cols)]),
    )
    # Only a document's first row holds its partial sums. Salt the null join keys to avoid skew.
    exploded = partial_sums.select(
        "*", posexplode_outer("rare").alias("place", "key")
    ).select(
        "doc_id",
        "text_key",
        "key",
        when(col("key").isNull(), F.hash("doc_id", "text_key"))
        .otherwise(F.hash("key"))
        .alias("salt"),
        when(coalesce("place", lit(0)) == 0, struct("n_keys", *value_cols)).alias(
            "so_far"
        ),
    )
    rare_values = key_table.where(~is_frequent).select(
        "key", F.hash("key").alias("salt"), *value_cols
    )
    n_copies = count("so_far")
    return (
        exploded.join(rare_values, ["key", "salt"], "left")
        .groupBy("doc_id", "text_key")
        .agg(
            F.max("so_far.n_keys").alias("n_keys"),
            *[
                (
                    (F.sum(f"so_far.{name}") + coalesce(F.sum(name), lit(0))) / n_copies
                ).alias(name)
                for name in value_cols
            ],
        )
    )


def _sum_by_key(
    keys: pa.Array, total_counts: pa.Array | None, train_counts: pa.Array | np.ndarray
) -> pa.RecordBatch:
    encoded = keys.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(int)
    sums = [
        np.bincount(codes, weights, len(encoded.dictionary)).astype(np.int64)
        for weights in (total_counts, train_counts)
    ]
    return pa.record_batch([encoded.dictionary, *sums], ["key", "uses", "count"])


def top_keys_condition(key_table: DataFrame, limit: int) -> Column:
    """Build a filter for the most frequent keys, capped at `limit` keys and `limit * _KEY_BYTES` bytes in total."""
    frequency_bucket = floor(4 * log2("uses"))
    key_weight = floor(octet_length(col("key").cast("string")) / _KEY_BYTES) + 1
    min_bucket, total_weight = float("inf"), 0
    for bucket, weight in sorted(
        key_table.groupBy(frequency_bucket).agg(F.sum(key_weight)).collect(),
        reverse=True,
    ):
        total_weight += weight
        if total_weight <= limit:
            min_bucket = bucket
    return frequency_bucket >= min_bucket
