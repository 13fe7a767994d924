"""Text batches stored in one contiguous byte buffer for vectorized word splitting and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetmuster.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    reduce_segments,
    iter_chunk_slices,
    concat_ranges,
    find_run_offsets,
)

# To bound memory usage, a task processes this many bytes of text at a time, or a single longer text.
CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that a chunk's row indices fit in `_ROW_BITS`.
_ROW_BYTES = 32
_ROW_BITS = 16

SPACE_BYTES = b" \t\n\x0b\x0c\r"
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def byte_class(byte_values: Iterable[int]) -> bytes:
    """Build a lookup table for `TextBatch.marks` that is true for `byte_values`."""
    byte_values = set(byte_values)
    return bytes(value in byte_values for value in range(256))


NOT_SPACE = byte_class(set(range(256)) - set(SPACE_BYTES))
# ASCII letters and digits, and every byte of a non-ASCII character.
WORDLIKE = byte_class(
    value for value in range(256) if value >= 0x80 or bytes([value]).isalnum()
)


@dataclass(frozen=True)
class TextBatch:
    """Concatenated UTF-8 texts; text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from an Arrow string or binary column, treating nulls as empty."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    @classmethod
    def in_portions(cls, column: pa.Array) -> Iterator[tuple[slice, TextBatch]]:
        """Split `column` into size-limited chunks and yield each chunk's row slice and texts."""
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy().astype(np.int64)
        for row_slice in iter_chunk_slices(sizes + _ROW_BYTES, CHUNK_BYTES):
            yield row_slice, cls.of(column[row_slice])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(self.data.lower(), self.offsets)

    def marks(self, lookup: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match `lookup`, a `byte_class` table."""
        return np.frombuffer(self.data.translate(lookup), bool)

    def words(self, lookup: bytes = NOT_SPACE) -> WordSpans:
        """Split each text into maximal runs of bytes that match `lookup`, a `byte_class` table."""
        in_word = np.concatenate([[False], self.marks(lookup), [False]])
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word[1:] & ~continues_word)
        ends = np.flatnonzero(in_word[:-1] & ~continues_word)
        return WordSpans(
            self.data, starts, ends - starts, np.searchsorted(starts, self.offsets)
        )


@dataclass(frozen=True)
class WordSpans:
    """Word spans in `data`; the spans of text `i` are at indices `offsets[i]:offsets[i + 1]`."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_bytes` bytes."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        windows = sliding_uint64(self.data)
        hashes = (
            mix64(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        block_offsets = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
        tail_blocks = windows[
            np.repeat(self.starts[long_words], n_tail_blocks) + block_offsets
        ]
        tail_blocks &= _LOW_BYTE_MASKS[
            np.minimum(np.repeat(lengths[long_words], n_tail_blocks) - block_offsets, 8)
        ]
        hashes[long_words] += reduce_segments(
            np.add,
            mix64(mix64(tail_blocks) + block_offsets.astype(np.uint64)),
            lengths_to_offsets(n_tail_blocks),
        )
        return hashes

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.starts + self.lengths]), len(self.data)
        )
        return split_at_offsets(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.starts)
        )


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of `data` between consecutive `offsets`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the 8-byte window at each position of `data` as a little-endian integer, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_shingles(hashes: np.ndarray, remaining: np.ndarray, size: int) -> np.ndarray:
    """Hash the shingle of `size` words starting at each word, truncated to the words `remaining` in its text."""
    combined = hashes.copy()
    for step in range(1, min(size, len(hashes))):
        np.copyto(
            combined[:-step],
            combined[:-step] * GOLDEN_GAMMA + hashes[step:],
            where=remaining[:-step] > step,
        )
    return mix64(combined)


def count_hashes_per_text(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct `hashes`, truncated to 48 bits and sorted, with their counts and per-text offsets."""
    if len(offsets) > 1 << _ROW_BITS:
        raise ValueError("Too many texts at once; use Texts.in_portions.")
    hash_bits = np.uint64(64 - _ROW_BITS)
    keys = np.sort(
        offsets_to_segment_ids(offsets).astype(np.uint64) << hash_bits
        | hashes >> np.uint64(_ROW_BITS)
    )
    run_offsets = find_run_offsets(keys)
    return (
        keys[run_offsets[:-1]] & _LOW_BYTE_MASKS[int(hash_bits) // 8],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )
