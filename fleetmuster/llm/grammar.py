"""Re-Pair compression of a sequence of ids (Larsson and Moffat, "Off-line dictionary-based compression", 2000).

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Each pass replaces many pairs at once.
Where two occurrences overlap, the more frequent pair takes priority, as it would in the sequential algorithm. Passes
continue until no pair has `MIN_PAIR_FREQUENCY` non-overlapping occurrences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fleetmuster.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, find_run_offsets

# A rule is stored as two symbols and a length, so it needs at least this many occurrences to save space.
MIN_PAIR_FREQUENCY = 4
_MAGIC = b"RPG1"


@dataclass(frozen=True)
class Grammar:
    """A compressed `sequence` of symbols and the rules that expand it.

    Symbols below `first_rule` are terminal ids. Symbol `first_rule + n` represents `left[n]` followed by `right[n]`,
    and expands to `lengths[n]` ids.
    """

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Grammar:
        """Compress `ids`, which must be below 2**31."""
        sequence = ids.astype("<u4")
        first_rule = int(ids.max(initial=0)) + 1
        rules = np.zeros((0, 2), "<u4")
        lengths = np.zeros(0, np.int64)
        # Track the active pairs and the positions of their two symbols. A position with an infrequent pair can never
        # hold a frequent one, since merging only extends its symbols outwards, so later passes can skip it.
        keep_mask = np.ones(len(sequence), bool)
        positions = np.arange(len(sequence), dtype=np.uint32)
        pairs = sequence[1:].astype("<u8") << np.uint64(32) | sequence[:-1]
        starts = positions[:-1]
        ends = positions[1:]
        while len(pairs) >= MIN_PAIR_FREQUENCY:
            overlaps_next = np.append(ends[:-1] == starts[1:], False)
            new_rules, replaced, rule_indices, is_active = _select_replacements(
                pairs, overlaps_next
            )
            symbols = (first_rule + len(rules) + rule_indices).astype("<u4")
            (
                sequence[starts[replaced]],
                keep_mask[ends[replaced]],
                is_active[replaced],
            ) = (symbols, False, False)
            with_prev = np.flatnonzero(overlaps_next[replaced - 1])
            with_next = np.flatnonzero(overlaps_next[replaced])
            pair_symbols = pairs.view("<u4").reshape(-1, 2)
            starts = starts.copy()
            pair_symbols[replaced[with_prev] - 1, 1] = symbols[with_prev]
            (
                pair_symbols[replaced[with_next] + 1, 0],
                starts[replaced[with_next] + 1],
            ) = (symbols[with_next], starts[replaced[with_next]])
            remaining = np.flatnonzero(is_active)
            pairs = pairs.take(remaining)
            starts = starts.take(remaining)
            ends = ends.take(remaining)
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate(
                [
                    lengths,
                    _get_expanded_lengths(new_rules, first_rule, lengths).sum(axis=1),
                ]
            )
        return cls(
            first_rule,
            rules[:, 0],
            rules[:, 1],
            lengths,
            np.compress(keep_mask, sequence),
        )

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the ids in `[start, stop)`, using the stored lengths to skip symbols outside that range."""
        offsets = lengths_to_offsets(
            _get_expanded_lengths(self.sequence, self.first_rule, self.lengths)
        )
        size = int(offsets[-1] if stop is None else min(stop, offsets[-1])) - start
        if size <= 0:
            return np.zeros(0, "<u4")
        symbol_slice = slice(
            np.searchsorted(offsets, start, "right") - 1,
            np.searchsorted(offsets, start + size),
        )
        symbols = self.sequence[symbol_slice]
        positions = offsets[symbol_slice] - start
        # The extra last element absorbs writes for positions before `start`.
        ids = np.empty(size + 1, "<u4")
        while len(symbols):
            ids[np.maximum(positions, -1)] = symbols
            nonterminals = np.flatnonzero(symbols >= self.first_rule)
            rule_indices = symbols[nonterminals].astype(np.int64) - self.first_rule
            positions = positions[nonterminals]
            left = self.left[rule_indices]
            right = self.right[rule_indices]
            right_starts = positions + _get_expanded_lengths(
                left, self.first_rule, self.lengths
            )
            needs_left = right_starts > 0
            needs_right = right_starts < size
            symbols = np.concatenate([left[needs_left], right[needs_right]])
            positions = np.concatenate(
                [positions[needs_left], right_starts[needs_right]]
            )
        return ids[:size]

    def to_bytes(self) -> bytes:
        """Serialize as the magic bytes, a header of five 32-bit integers, and the four bit-packed arrays."""
        symbol_bits = (self.first_rule + len(self.left) - 1).bit_length()
        length_bits = int(self.lengths.max(initial=0)).bit_length()
        header = np.array(
            [
                self.first_rule,
                len(self.left),
                len(self.sequence),
                symbol_bits,
                length_bits,
            ],
            "<u4",
        )
        arrays = self.left, self.right, self.lengths, self.sequence
        bit_widths = symbol_bits, symbol_bits, length_bits, symbol_bits
        return b"".join([_MAGIC, header.tobytes(), *map(_pack, arrays, bit_widths)])

    @classmethod
    def from_bytes(cls, data: bytes) -> Grammar:
        """Deserialize the output of `to_bytes`. Raises `ValueError` if the magic bytes or length are invalid."""
        if data[: len(_MAGIC)] != _MAGIC:
            raise ValueError("These bytes are not a stored grammar.")
        header = np.frombuffer(data, "<u4", 5, len(_MAGIC))
        first_rule, n_rules, n_symbols, symbol_bits, length_bits = header.tolist()
        remaining = np.frombuffer(data, np.uint8, offset=len(_MAGIC) + header.nbytes)
        arrays = []
        for count, bits in (
            (n_rules, symbol_bits),
            (n_rules, symbol_bits),
            (n_rules, length_bits),
            (n_symbols, symbol_bits),
        ):
            values, remaining = _unpack(remaining, count, bits)
            arrays.append(values)
        if len(remaining):
            raise ValueError("The stored grammar is followed by other bytes.")
        return cls(first_rule, *arrays)


def _get_expanded_lengths(
    symbols: np.ndarray, first_rule: int, lengths: np.ndarray
) -> np.ndarray:
    return np.append(1, lengths).take(
        symbols.astype(np.int64) - (first_rule - 1), mode="clip"
    )


def _select_replacements(
    pairs: np.ndarray, overlaps_next: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Select the `pairs` to replace in one pass. `overlaps_next` marks pairs that share a symbol with the next pair.

    Returns the new rules, the positions to replace, the rule index for each replacement, and a mask of positions with
    a frequent pair. The most frequent pair takes priority at all its positions, so every pass makes progress.
    """
    # In a run of identical symbols, count only every other position.
    repeats = np.flatnonzero((pairs[1:] == pairs[:-1]) & overlaps_next[:-1]) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    overlapping = repeats[(repeats - run_starts) % 2 == 0]
    sorted_pairs = np.delete(pairs, overlapping)
    sorted_pairs.sort()
    # Drop `MIN_PAIR_FREQUENCY - 1` occurrences of each pair, leaving only frequent pairs.
    excess_pairs = np.compress(
        sorted_pairs[MIN_PAIR_FREQUENCY - 1 :]
        == sorted_pairs[: 1 - MIN_PAIR_FREQUENCY],
        sorted_pairs,
    )
    run_offsets = find_run_offsets(excess_pairs)
    distinct_pairs = excess_pairs[run_offsets[:-1]]
    # Break ties by hash. Breaking them by value would replace only one pair per pass in a run of increasing ids.
    priorities = np.diff(run_offsets).astype(np.int64) << 31 | _hash_pairs(
        distinct_pairs ^ distinct_pairs * GOLDEN_GAMMA, 31
    )
    frequent_pairs = np.append(
        ~np.uint64(0), distinct_pairs[np.argsort(priorities, kind="stable")]
    )

    pair_ranks = np.append(_lookup_pair_ranks(pairs, frequent_pairs), np.int32(0))
    is_frequent = pair_ranks[:-1] > 0
    pair_ranks[overlapping] = 0
    is_local_max = pair_ranks[:-1] > pair_ranks[1:] * overlaps_next
    is_local_max[1:] &= pair_ranks[1:-1] > pair_ranks[:-2] * overlaps_next[:-1]
    positions = np.flatnonzero(is_local_max)
    ranks = pair_ranks[positions]
    meets_threshold = (
        np.bincount(ranks, minlength=len(frequent_pairs)) >= MIN_PAIR_FREQUENCY
    )
    selected = np.flatnonzero(meets_threshold.take(ranks))
    return (
        frequent_pairs[meets_threshold].view("<u4").reshape(-1, 2),
        positions[selected],
        (np.cumsum(meets_threshold) - 1).take(ranks[selected]),
        is_frequent,
    )


def _lookup_pair_ranks(pairs: np.ndarray, frequent_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in `frequent_pairs`, or 0 if absent. Only hash collisions need a binary search."""
    bits = len(frequent_pairs).bit_length() + 4
    table = np.zeros(1 << bits, np.int32)
    buckets = _hash_pairs(frequent_pairs, bits)
    indices = np.arange(len(frequent_pairs))
    table[buckets] = indices
    table[buckets[table[buckets] != indices]] = -1
    colliding = np.flatnonzero(table[buckets] < 0)
    colliding = colliding[np.argsort(frequent_pairs[colliding])]
    ranks = table.take(_hash_pairs(pairs, bits))
    unresolved = np.flatnonzero(ranks < 0)
    ranks[unresolved] = colliding.take(
        np.searchsorted(frequent_pairs[colliding], pairs[unresolved]), mode="clip"
    )
    ranks *= frequent_pairs.take(ranks) == pairs
    return ranks


def _hash_pairs(pairs: np.ndarray, bits: int) -> np.ndarray:
    hashes = pairs * GOLDEN_GAMMA
    hashes >>= np.uint64(64 - bits)
    return hashes.view(np.int64)


def _plane_layout(bits: int) -> list[tuple[int, bool]]:
    """Return `(shift, is_byte)` for each plane of a `bits`-wide value: one per whole byte and one per remaining bit."""
    aligned_bits = bits - bits % 8
    return [(shift, True) for shift in range(0, aligned_bits, 8)] + [
        (shift, False) for shift in range(aligned_bits, bits)
    ]


def _pack(values: np.ndarray, bits: int) -> bytes:
    planes = (
        ((values >> shift).astype(np.uint8), is_byte)
        for shift, is_byte in _plane_layout(bits)
    )
    return b"".join(
        plane if is_byte else np.packbits(plane & 1) for plane, is_byte in planes
    )


def _unpack(data: np.ndarray, count: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    values = np.zeros(count, "<u4")
    for shift, is_byte in _plane_layout(bits):
        size = count if is_byte else (count + 7) // 8
        if len(data) < size:
            raise ValueError("The stored grammar is cut short.")
        plane, data = data[:size], data[size:]
        values |= (plane if is_byte else np.unpackbits(plane, count=count)).astype(
            "<u4"
        ) << shift
    return values, data
