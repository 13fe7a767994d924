"""Distributed Bloom filters that let most rows bypass a shuffle.

Each key sets four bits of one 64-bit word. Tasks build two bit planes: bits set at least once (`seen`) and at least
twice (`twice`). Partial planes merge losslessly, so they are merged per segment on the executors, and only the final
plane is broadcast. There are no false negatives, and false positives only send more rows through the exact comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, struct, xxhash64

from fleetmuster.llm.arrays import mix64, find_run_offsets
from fleetmuster.sources.scratch import ScratchSpace

# Four keys per word give a false positive rate of about 1 in 200.
KEYS_PER_WORD = 4
# Broadcast size limit. Larger planes are OR-folded to fit, which adds false positives but no false negatives.
MAX_FILTER_BYTES = 128 << 20
# Number of words merged per task: 2 MB per plane.
SEGMENT_WORDS = 1 << 18

Probe = Callable[[Column], Column]


def build_duplicate_filter(
    keys_df: DataFrame, count: int, max_bytes: int = MAX_FILTER_BYTES
) -> Probe:
    """Build a predicate that matches every duplicate key in `keys_df`, a single column of about `count` longs."""
    return _build_filter(keys_df, count, "twice", max_bytes)


def build_membership_filter(
    keys_df: DataFrame, count: int, max_bytes: int = MAX_FILTER_BYTES
) -> Probe:
    """Build a predicate that matches every key in `keys_df`, a single column of about `count` longs."""
    return _build_filter(keys_df, count, "seen", max_bytes)


def without(
    df: DataFrame,
    exclude_df: DataFrame,
    join_keys: Mapping[str, Column],
    scratch: ScratchSpace,
) -> DataFrame:
    """Anti-join `df` with `exclude_df` on `join_keys`, using null-safe equality.

    Only rows that match a Bloom filter of the excluded keys are joined. The rest are not shuffled.
    """
    exclude_df, count = scratch.keep_counting(
        exclude_df.select(*join_keys).distinct(), lit(True)
    )
    is_candidate = build_membership_filter(
        exclude_df.select(xxhash64(*join_keys)), count
    )(xxhash64(*join_keys.values()))
    candidates_df = df.filter(is_candidate).select(
        struct("*").alias("row"), *[key.alias(name) for name, key in join_keys.items()]
    )
    unmatched_df = candidates_df.join(
        exclude_df,
        reduce(
            and_,
            [candidates_df[name].eqNullSafe(exclude_df[name]) for name in join_keys],
        ),
        "anti",
    )
    return df.filter(~is_candidate).union(unmatched_df.select("row.*"))


def _build_filter(
    keys_df: DataFrame, count: int, plane_name: str, max_bytes: int
) -> Probe:
    words = 1 << (count // KEYS_PER_WORD).bit_length()
    folded_words = min(words, 1 << (max(max_bytes // 8, 1).bit_length() - 1))
    segments = min(max(words // SEGMENT_WORDS, 1), folded_words)

    def merge_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = {
            name: np.zeros(words // segments, np.int64) for name in ("seen", "twice")
        }
        for batch in batches:
            segment = batch["segment"][:1]
            for part in zip(batch["slots"], batch["seen"], batch["twice"], strict=True):
                slots, seen, twice = (values.values.to_numpy() for values in part)
                planes["twice"][slots] |= twice | planes["seen"][slots] & seen
                planes["seen"][slots] |= seen
        folded = np.bitwise_or.reduce(
            planes[plane_name].reshape(-1, folded_words // segments)
        )
        yield pa.record_batch({"segment": segment, "bits": [folded.tobytes()]})

    merged_df = (
        keys_df.mapInArrow(
            partial(_build_partial_planes, words, segments),
            "segment long, slots array<long>, seen array<long>, twice array<long>",
        )
        .groupBy("segment")
        .applyInArrow(merge_segment, "segment long, bits binary")
    )
    bits = np.zeros(folded_words, np.int64)
    for row in merged_df.collect():
        bits[row.segment :: segments] = np.frombuffer(row.bits, np.int64)
    broadcast_bits = keys_df.sparkSession.sparkContext.broadcast(bits)

    @arrow_udf("boolean")
    def in_filter(column: pa.Array) -> pa.Array:
        word_indices, masks = _compute_word_masks(column, folded_words)
        return pa.array(broadcast_bits.value[word_indices] & masks == masks)

    return in_filter


def _compute_word_masks(keys: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask, with one bit set in each 16-bit lane."""
    hashes = mix64(keys.fill_null(0).to_numpy().view(np.uint64)).view(np.int64)
    bits = [
        np.int64(1) << (16 * lane + (hashes >> (48 + 4 * lane) & 15))
        for lane in range(4)
    ]
    return hashes & (words - 1), np.bitwise_or.reduce(bits)


def _build_partial_planes(
    words: int, segments: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield both planes for each batch by segment. Empty words are omitted, so a hot key costs one word per batch."""
    for batch in filter(len, batches):
        word_indices, masks = _compute_word_masks(batch.column(0), words)
        order = np.lexsort((word_indices, word_indices % segments))
        run_starts = find_run_offsets(word_indices[order])[:-1]
        bit_counts = np.add.reduceat(
            np.unpackbits(masks[order].view(np.uint8)).reshape(-1, 64),
            run_starts,
            dtype=np.int32,
        )
        slots, segment_ids = np.divmod(word_indices[order][run_starts], segments)
        seen, twice = (
            np.packbits(bit_counts >= min_count).view(np.int64) for min_count in (1, 2)
        )
        segment_offsets = find_run_offsets(segment_ids)
        list_arrays = [
            pa.ListArray.from_arrays(segment_offsets, values)
            for values in (slots, seen, twice)
        ]
        yield pa.record_batch(
            [segment_ids[segment_offsets[:-1]], *list_arrays],
            ["segment", "slots", "seen", "twice"],
        )
