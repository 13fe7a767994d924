"""A prefix-filtered join (Xiao, Wang, Lin and Yu, 2008) between short passages and text windows of the same length.

Each passage is represented as a set of word shingles. A window that contains r of the passage's n shingles must contain
at least one of any n - r + 1 of them. Only the n - r + 1 rarest are indexed, and only windows around them are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from fleetmuster.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    reduce_segments,
    iter_chunk_slices,
    concat_ranges,
)
from fleetmuster.llm.texts import WordSpans, hash_shingles

# Limits memory use during verification, regardless of how often a prefix shingle occurs.
_SHINGLES_PER_CHUNK = 1 << 21


@dataclass(frozen=True)
class Passages:
    """Spans over the `words` of a batch of items, all split into shingles of `size` words.

    `shingles` holds the distinct shingle hashes, and `codes` maps each word position to its index in `shingles`.
    """

    size: int
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    words: pa.Array
    shingles: pd.Index
    codes: np.ndarray

    @classmethod
    def of(
        cls, items: WordSpans, window: int | None, shingle_words: int
    ) -> list[Passages]:
        """Build a passage per sliding window of `window` words, or per item if it is shorter or `window` is None.

        A passage shorter than `shingle_words` becomes a single shingle, so the result has one group per shingle size.
        """
        n_words, groups = np.diff(items.offsets), []
        lengths = n_words if window is None else np.minimum(n_words, window)
        sizes = np.minimum(lengths, shingle_words)
        for size in np.unique(sizes[sizes > 0]).tolist():
            counts = np.where(sizes == size, n_words - lengths + 1, 0)
            item_ids = offsets_to_segment_ids(lengths_to_offsets(counts))
            starts = concat_ranges(items.offsets[:-1], counts)
            is_shingle_start = (np.repeat(sizes, n_words) == size) & (
                items.remaining() >= size
            )
            hashes = hash_shingles(items.hashes(), items.remaining(), size)
            shingles = pd.Index(pd.unique(hashes[is_shingle_start]))
            codes = shingles.get_indexer(hashes)
            groups.append(
                cls(
                    size,
                    item_ids,
                    starts,
                    lengths[item_ids],
                    items.strings(),
                    shingles,
                    codes,
                )
            )
        return groups

    def find(self, hashes: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Return the code of the shingle starting at each word, or -1 if no passage contains it."""
        codes = self.shingles.get_indexer(hash_shingles(hashes, remaining, self.size))
        return np.where(remaining >= self.size, codes, -1)


@dataclass(frozen=True)
class Matches:
    """Matching windows, each with its passage's item, start and length in words, and whether it is an exact match."""

    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    verbatim: np.ndarray


class PrefixIndex:
    """Inverted index for finding windows with at least a `containment` fraction of a passage's distinct shingles."""

    def __init__(self, passages: Passages, frequencies: np.ndarray, containment: float):
        self.passages = passages
        self._spans = passages.lengths - passages.size + 1
        passage = offsets_to_segment_ids(lengths_to_offsets(self._spans))
        self._members = np.unique(
            self._pair(
                passage, passages.codes[concat_ranges(passages.starts, self._spans)]
            )
        )
        passage, shingle = np.divmod(self._members, len(passages.shingles))
        set_sizes = np.bincount(passage)
        self._required = np.maximum(np.ceil(containment * set_sizes - 1e-9), 1).astype(
            int
        )

        rarest_first = np.lexsort((shingle, frequencies[shingle], passage))
        prefixes = rarest_first[
            concat_ranges(
                lengths_to_offsets(set_sizes)[:-1], set_sizes - self._required + 1
            )
        ]
        self._postings = passage[prefixes][np.argsort(shingle[prefixes], kind="stable")]
        self._posting_counts = np.bincount(
            shingle[prefixes], minlength=len(passages.shingles)
        )
        self._posting_starts = lengths_to_offsets(self._posting_counts)

    def search(
        self, words: WordSpans, hashes: np.ndarray, remaining: np.ndarray
    ) -> Iterator[Matches]:
        """Yield all matching windows in `words`. The results may contain duplicates."""
        codes = self.passages.find(hashes, remaining)
        hit_positions = np.flatnonzero(codes >= 0)
        counts = self._posting_counts[codes[hit_positions]]
        probes = hit_positions[counts > 0]
        counts = counts[counts > 0]
        strings = words.strings() if len(probes) else None
        for chunk in iter_chunk_slices(
            counts * int(self._spans.max()) ** 2, _SHINGLES_PER_CHUNK
        ):
            passage = self._postings[
                concat_ranges(self._posting_starts[codes[probes[chunk]]], counts[chunk])
            ]
            windows = self._windows_around(
                np.repeat(probes[chunk], counts[chunk]),
                passage,
                words.offsets,
                hit_positions,
            )
            yield self._verified(*windows, codes, strings)

    def _pair(self, group_id: np.ndarray, shingle: np.ndarray) -> np.ndarray:
        return group_id * len(self.passages.shingles) + shingle

    def _windows_around(
        self,
        probes: np.ndarray,
        passage: np.ndarray,
        offsets: np.ndarray,
        hit_positions: np.ndarray,
    ) -> np.ndarray:
        """Return the passage, start and shingle count of each window that passes the length and position filters."""
        text_idx = np.searchsorted(offsets, probes, "right") - 1
        first = offsets[text_idx]
        stop = offsets[text_idx + 1] - self.passages.size + 1
        span = np.minimum(self._spans[passage], stop - first)
        min_start = np.maximum(probes - span + 1, first)
        max_start = np.minimum(probes, stop - span)
        n_windows = np.where(
            span >= self._required[passage], max_start - min_start + 1, 0
        )
        passage = np.repeat(passage, n_windows)
        start = concat_ranges(min_start, n_windows)
        span = np.repeat(span, n_windows)
        # Only positions whose shingle occurs in a passage can contribute to the overlap.
        max_overlap = np.searchsorted(hit_positions, start + span) - np.searchsorted(
            hit_positions, start
        )
        return np.unique(
            np.stack([passage, start, span])[:, max_overlap >= self._required[passage]],
            axis=1,
        )

    def _verified(
        self,
        passage: np.ndarray,
        start: np.ndarray,
        span: np.ndarray,
        codes: np.ndarray,
        strings: pa.Array,
    ) -> Matches:
        window = offsets_to_segment_ids(lengths_to_offsets(span))
        shingle = codes[concat_ranges(start, span)]
        lookup_keys = self._pair(passage[window], shingle)
        is_shared = (shingle >= 0) & (
            self._members.take(np.searchsorted(self._members, lookup_keys), mode="clip")
            == lookup_keys
        )
        hit_windows = np.unique(self._pair(window, shingle)[is_shared]) // len(
            self.passages.shingles
        )
        is_match = (
            np.bincount(hit_windows, minlength=len(span)) >= self._required[passage]
        )
        passage = passage[is_match]
        start = start[is_match]
        lengths = span[is_match] + self.passages.size - 1

        passage_words = self.passages.words.take(
            concat_ranges(self.passages.starts[passage], lengths)
        )
        word_matches = pc.equal(
            strings.take(concat_ranges(start, lengths)), passage_words
        ).to_numpy(False)
        verbatim = (
            reduce_segments(np.add, word_matches, lengths_to_offsets(lengths), np.int64)
            == self.passages.lengths[passage]
        )
        return Matches(self.passages.items[passage], start, lengths, verbatim)
