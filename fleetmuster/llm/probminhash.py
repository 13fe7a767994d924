"""Weighted word shingles, their probability Jaccard similarity, and signatures that estimate it.

Probability Jaccard similarity (Moulton and Jiang, 2018) compares two texts as distributions over shingles. If no
shingle repeats, it equals the ordinary Jaccard index. Signatures are computed with ProbMinHash (Ertl, 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from fleetmuster.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    reduce_segments,
)
from fleetmuster.llm.texts import TextBatch, count_hashes_per_text, hash_shingles

# Prevents floating-point error from rejecting a similarity that is exactly at the threshold.
TOLERANCE = 1e-9
# When few shingles remain active, each draws multiple arrivals per round, about this many in total.
_ARRIVALS_PER_ROUND = 1 << 13


@dataclass(frozen=True)
class ShingleBags:
    """Each text's distinct `shingles` in ascending order, with `weights` of 1 + log(count)."""

    shingles: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, size: int) -> ShingleBags:
        """Build shingles of `size` lowercased words. A shorter text gets one shingle, or none if it has no words."""
        words = texts.lower().words()
        remaining = words.remaining()
        n_words = np.diff(words.offsets)
        is_shingle_start = remaining >= np.repeat(np.minimum(n_words, size), n_words)
        offsets = lengths_to_offsets(np.maximum(n_words - size + 1, n_words > 0))
        shingles, counts, offsets = count_hashes_per_text(
            hash_shingles(words.hashes(), remaining, size)[is_shingle_start], offsets
        )
        return cls(shingles, 1 + np.log(counts), offsets)

    @classmethod
    def of_column(cls, column: pa.Array, size: int) -> ShingleBags:
        """Build shingle bags from a non-empty Arrow text column. See `of`."""
        parts = [cls.of(texts, size) for _, texts in TextBatch.in_portions(column)]
        sizes = np.concatenate([np.diff(part.offsets) for part in parts])
        shingles = [part.shingles for part in parts]
        weights = [part.weights for part in parts]
        return cls(
            np.concatenate(shingles), np.concatenate(weights), lengths_to_offsets(sizes)
        )

    def shares(self) -> np.ndarray:
        """Return the weights normalized to sum to 1 within each bag."""
        return self.weights / np.repeat(
            reduce_segments(np.add, self.weights, self.offsets), np.diff(self.offsets)
        )

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit hashes per bag, which together identify identical bags."""
        entries = mix64(self.shingles) + self.weights.astype(np.float32).view(np.uint32)
        return np.column_stack(
            [
                reduce_segments(np.add, mix64(entries, seed), self.offsets)
                for seed in (1, 2)
            ]
        )

    def signatures(self, n_registers: int) -> np.ndarray:
        """Compute ProbMinHash signatures: for each bag and register, a 32-bit hash of the first shingle to arrive.

        Each shingle is a Poisson process, seeded by its hash and with its weight as the rate, whose arrivals go to
        random registers. A process stops once its arrival time exceeds that of every register in its bag, which is
        immediate for most shingles. Two bags match in a register with probability equal to their similarity.
        """
        # Each register packs the arrival time into the high bits, which preserves its order, and the hash into the low.
        registers = np.full(
            (len(self.offsets) - 1, n_registers), np.iinfo(np.uint64).max
        )
        seeds = mix64(self.shingles)
        bag_ids = offsets_to_segment_ids(self.offsets)
        weights = self.weights
        last_times = np.zeros(len(seeds))
        n_drawn = 0
        shift = np.uint64(32)
        while len(seeds):
            batch_size = max(_ARRIVALS_PER_ROUND // len(seeds), 1)
            random_bits = mix64(
                seeds
                + np.arange(n_drawn, n_drawn + batch_size, dtype=np.uint64)[:, None]
                * GOLDEN_GAMMA
            )
            intervals = -np.log((random_bits.astype(np.uint32) + 0.5) / 2**32) / weights
            intervals[0] += last_times
            times = intervals.cumsum(axis=0) if batch_size > 1 else intervals
            packed_arrivals = (
                times.astype(np.float32).view(np.uint32).astype(np.uint64) << shift
                | seeds >> shift
            )
            register_idx = (
                (random_bits >> shift) * np.uint64(n_registers) >> shift
            ).view(np.int64)
            np.minimum.at(
                registers.reshape(-1),
                (bag_ids * n_registers + register_idx).ravel(),
                packed_arrivals.ravel(),
            )
            active = np.flatnonzero(
                packed_arrivals[-1] < registers.max(axis=1)[bag_ids]
            )
            seeds = seeds[active]
            bag_ids = bag_ids[active]
            weights = weights[active]
            last_times = times[-1, active]
            n_drawn += batch_size
        return registers.astype(np.uint32)


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Split each signature into `bands` equal parts and hash each to a 64-bit LSH key. Keys differ across bands."""
    indexed_values = signatures | np.arange(
        signatures.shape[1], dtype=np.uint64
    ) << np.uint64(32)
    return (
        mix64(indexed_values)
        .reshape(len(signatures), bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def probability_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the exact similarity of two bags from each bag's normalized weights for their shared shingles."""
    order = np.argsort(left / right)
    left, right = left[order], right[order]
    # In this order, `right` has the larger relative weight up to a given shingle's position, and `left` after it.
    return float(
        (
            1
            / ((1 - left.cumsum()) / left + (1 - right.sum() + right.cumsum()) / right)
        ).sum()
    )


def find_spanning_edges(
    bags: ShingleBags, classes: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield just enough verified bag pairs to merge all `classes` connected by a similarity of at least `threshold`.

    Pairs within a class are skipped, so n near duplicates need about n comparisons. Two exact upper bounds prune most
    other pairs: the weight a bag shares with any other bag, and the weights the two bags share with each other.
    """
    codes, unique_shingles = pd.factorize(bags.shingles)
    is_shared = np.bincount(codes)[codes] > 1
    codes = codes[is_shared]
    weights = bags.shares()[is_shared]
    offsets = lengths_to_offsets(is_shared)[bags.offsets]
    classes = pd.factorize(classes)[0]
    cutoff = threshold - TOLERANCE
    pending = np.flatnonzero(reduce_segments(np.add, weights, offsets) >= cutoff)
    while len(pending) and np.ptp(classes[pending]):
        pivot = pending[np.bincount(classes[pending])[classes[pending]].argmin()]
        pending = pending[pending != pivot]
        weight_lookup = np.zeros(len(unique_shingles))
        pivot_slice = slice(*offsets[pivot : pivot + 2])
        weight_lookup[codes[pivot_slice]] = weights[pivot_slice]
        pivot_weights = weight_lookup[codes]
        pivot_overlap, other_overlap = (
            reduce_segments(np.add, values, offsets)[pending]
            for values in (pivot_weights, weights * (pivot_weights > 0))
        )
        for other in pending[
            (pivot_overlap > 0)
            & (
                pivot_overlap * other_overlap
                >= cutoff
                * (pivot_overlap + other_overlap - pivot_overlap * other_overlap)
            )
        ]:
            shared_idx = offsets[other] + np.flatnonzero(
                pivot_weights[offsets[other] : offsets[other + 1]]
            )
            if (
                classes[other] != classes[pivot]
                and probability_jaccard(pivot_weights[shared_idx], weights[shared_idx])
                >= cutoff
            ):
                classes[classes == classes[other]] = classes[pivot]
                yield pivot, other
