"""Benchmark decontamination: find benchmark items in documents to keep test data out of the training set.

The benchmark is joined against all documents in blocks of bounded size. For each block, one pass counts its shingle
frequencies in the corpus, and a second probes a `PrefixIndex` of the rarest shingles. Document text is not shuffled,
so even a passage shared by a third of the corpus does not create a hot key.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    floor,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    xxhash64,
)

from fleetmuster.llm.arrays import reduce_segments
from fleetmuster.llm.bloom import without
from fleetmuster.llm.prefix_index import Passages, PrefixIndex
from fleetmuster.llm.tasks import (
    doc_id,
    broadcast_by_value,
    text,
    text_key,
    with_start_offset,
    iter_text_batches,
)
from fleetmuster.llm.texts import WORDLIKE, TextBatch
from fleetmuster.sources.scratch import ScratchSpace

# Limits each broadcast: a block holds this many bytes of item text, plus at most one more item.
BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a benchmark item in a document.

    A passage is any `window_words` consecutive words of an item, or the whole item if it is shorter or `window_words`
    is None. It matches a document window of the same length that contains at least the `containment` fraction of its
    shingles. With `verbatim`, the window must also match word for word.
    """

    window_words: int | None = 10
    shingle_words: int = 3
    containment: float = 1.0
    verbatim: bool = True


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find occurrences of `benchmark` items (`item_id`, `text`) in `docs`.

    Returns one row per distinct `doc_id` (including null) and `text_key`, with `n_words`; `hits`, each a string
    `item_id` with the `start` and `end` word offsets of a matched span; `n_hit`, the number of words in any span; and
    the sorted `item_ids`. Empty or null documents and items have no words. A null `item_id` becomes the empty string,
    and items with the same id are treated as one. Other columns are ignored, and an empty benchmark produces no hits.
    """
    texts_df = docs.select(doc_id(), text_key(), text())
    block_results = [
        _search_block(texts_df, items, config)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    ]
    hits = sort_array(array_distinct(flatten(collect_set("hits"))))
    return (
        reduce(DataFrame.union, block_results)
        .groupBy("doc_id", "text_key")
        .agg(F.max("n_words").alias("n_words"), hits.alias("hits"))
        .withColumns(
            {
                "n_hit": _count_covered_words(col("hits")),
                "item_ids": sort_array(array_distinct("hits.item_id")),
            }
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: ScratchSpace,
    config: OverlapConfig = OverlapConfig(),
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, preserving all columns."""
    contaminated_df = find_contamination(docs, benchmark, config).filter(
        size("hits") > 0
    )
    return without(
        docs, contaminated_df, {"doc_id": doc_id(), "text_key": text_key()}, scratch
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield benchmark items one block at a time. Always yields at least one block."""
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items_df = benchmark.select(item_id, text()).distinct()
    offsets_df = with_start_offset(
        items_df, xxhash64("item_id", "text"), octet_length("text") + 1
    )
    with ScratchSpace(benchmark.sparkSession, "benchmark") as scratch:
        offsets_df = scratch.keep(
            offsets_df.withColumn("block", floor(col("start") / block_bytes))
        )
        for (block,) in offsets_df.select("block").distinct().collect() or [(0,)]:
            yield offsets_df.filter(col("block") == block).toArrow()


def _search_block(
    texts_df: DataFrame, items: pa.Table, config: OverlapConfig
) -> DataFrame:
    words = TextBatch.of(items["text"].combine_chunks()).lower().words(WORDLIKE)
    groups = Passages.of(words, config.window_words, config.shingle_words)
    group_frequencies = zip(groups, _count_shingles(texts_df, groups), strict=True)
    indexes = [
        PrefixIndex(group, frequencies, config.containment)
        for group, frequencies in group_frequencies
    ]
    shared = broadcast_by_value(
        texts_df.sparkSession, (indexes, items["item_id"].combine_chunks())
    )
    return texts_df.mapInArrow(
        partial(_find_hits, shared, config.verbatim),
        "doc_id long, text_key long, n_words long, hits array<struct<start: long, end: long, item_id: string>>",
    )


def _count_shingles(texts_df: DataFrame, groups: list[Passages]) -> list[np.ndarray]:
    """Count the occurrences of each passage group's shingles across `texts_df`."""
    broadcast_groups = broadcast_by_value(texts_df.sparkSession, groups)
    group_offsets = np.cumsum([0, *(len(group.shingles) for group in groups)])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(group_offsets[-1], np.int64)
        for _, text_batch in iter_text_batches(batches):
            words = text_batch.lower().words(WORDLIKE)
            hashes = words.hashes()
            remaining = words.remaining()
            for offset, group in zip(
                group_offsets, broadcast_groups.value, strict=False
            ):
                shingle_ids = group.find(hashes, remaining)
                np.add.at(counts, offset + shingle_ids[shingle_ids >= 0], 1)
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["shingle", "count"]
        )

    counts_df = (
        texts_df.select("text")
        .mapInArrow(count_partition, "shingle long, count long")
        .groupBy("shingle")
        .sum("count")
    )
    shingles, counts = (column.to_numpy() for column in counts_df.toArrow())
    broadcast_groups.destroy()
    return np.split(
        np.bincount(shingles, counts, group_offsets[-1]), group_offsets[1:]
    )[:-1]


def _find_hits(
    shared: Broadcast, only_verbatim: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    indexes, item_ids = shared.value
    for rows, text_batch in iter_text_batches(batches):
        words = text_batch.lower().words(WORDLIKE)
        hashes, remaining = words.hashes(), words.remaining()
        merged_spans = [np.zeros((3, 0), np.int64)]
        for matches in (
            matches
            for index in indexes
            for matches in index.search(words, hashes, remaining)
        ):
            spans = np.stack(
                [matches.items, matches.starts, matches.starts + matches.lengths]
            )
            merged_spans.append(
                _merge_spans(
                    spans[:, matches.verbatim] if only_verbatim else spans, len(hashes)
                )
            )
        merged_spans = _merge_spans(np.concatenate(merged_spans, axis=1), len(hashes))
        item, start, end = merged_spans[:, np.argsort(merged_spans[1])]
        hit_offsets = np.searchsorted(start, words.offsets)
        doc_starts = np.repeat(words.offsets[:-1], np.diff(hit_offsets))
        fields = {
            "start": start - doc_starts,
            "end": end - doc_starts,
            "item_id": item_ids.take(item),
        }
        hits = pa.record_batch(fields).to_struct_array()
        yield pa.record_batch(
            [
                rows["doc_id"],
                rows["text_key"],
                np.diff(words.offsets),
                pa.ListArray.from_arrays(hit_offsets, hits),
            ],
            ["doc_id", "text_key", "n_words", "hits"],
        )


def _merge_spans(spans: np.ndarray, n_words: int) -> np.ndarray:
    """Merge overlapping spans per item. The input and output arrays have three rows: item, start and end."""
    item, start, end = spans[:, np.lexsort(spans[1::-1])]
    prev_max_end = np.maximum.accumulate(np.append(0, item * n_words + end))[:-1]
    group_starts = np.flatnonzero(item * n_words + start >= prev_max_end)
    return np.stack(
        [
            item[group_starts],
            start[group_starts],
            reduce_segments(np.maximum, end, np.append(group_starts, len(end))),
        ]
    )


def _count_covered_words(hits: Column) -> Column:
    """Count the words covered by at least one of `hits`, which must be sorted by start."""

    def add_hit(acc: Column, hit: Column) -> Column:
        end = greatest(acc.end, hit.end)
        return struct(
            (acc.words + end - greatest(acc.end, hit.start)).alias("words"),
            end.alias("end"),
        )

    return aggregate(
        hits, expr("struct(0L AS words, 0L AS end)"), add_hit, lambda acc: acc.words
    )
