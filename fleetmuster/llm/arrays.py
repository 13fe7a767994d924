"""NumPy helpers for ragged arrays, stored as a flat array with `offsets` delimiting one segment per row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash uint64 `values` with the bijective SplitMix64 mixer. Different seeds give uncorrelated results."""
    mixed = values + np.uint64((seed + 1) * int(GOLDEN_GAMMA) % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment `lengths` to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_segments(
    reducer: np.ufunc,
    values: np.ndarray,
    offsets: np.ndarray,
    dtype: type | None = None,
) -> np.ndarray:
    """Reduce each segment of `values` with `reducer`, returning 0 for empty segments."""
    non_empty = offsets[1:] > offsets[:-1]
    reduced = np.zeros(len(non_empty), dtype or values.dtype)
    reduced[non_empty] = reducer.reduceat(
        values, offsets[:-1][non_empty], dtype=reduced.dtype
    )
    return reduced


def find_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def iter_chunk_slices(sizes: np.ndarray, max_chunk_size: int) -> Iterator[slice]:
    """Yield consecutive slices of `sizes` totalling at most `max_chunk_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_chunk_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
