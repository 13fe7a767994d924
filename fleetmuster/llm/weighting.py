"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) computed over a range of tree levels.

Each byte is decomposed into eight binary decisions, each with its own tree over the preceding bytes. A node is packed
into one integer: its context, with the most recent byte most significant, followed by a byte holding a leading 1 and
the bits decided so far. Each node mixes its own Krichevsky-Trofimov (KT) estimate with its children's, weighted by how
well each predicts the training counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

_TABULATED = 1024
_LOG_GAMMA_OF_HALVES = np.array(
    [math.inf, *(math.lgamma(n / 2) for n in range(1, _TABULATED))]
)


@dataclass(frozen=True)
class Level:
    """The `nodes` at one tree depth. `counts` has two rows, for 0 bits and 1 bits.

    `log_children` is the sum of each node's children's log weighted probabilities, or None at the leaf level.
    """

    nodes: np.ndarray
    counts: np.ndarray
    log_children: np.ndarray | None


@dataclass(frozen=True)
class Mixture:
    """Per-node bit probability over a range of levels: `mixed[bit] + rest * p`, where p comes from deeper levels."""

    mixed: np.ndarray
    rest: np.ndarray

    def at(self, indices: np.ndarray) -> Mixture:
        """Select the mixtures of the nodes at `indices`."""
        return Mixture(self.mixed.take(indices, axis=1), self.rest.take(indices))

    def then(self, deeper: Mixture) -> Mixture:
        """Compose this mixture with that of the `deeper` levels."""
        return Mixture(self.mixed + self.rest * deeper.mixed, self.rest * deeper.rest)


def build_leaf_level(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[Level, np.ndarray, np.ndarray]:
    """Return the leaf level for `ngrams` (context plus byte), and the leaf index and bit of each one's 8 decisions."""
    prefixed_bytes = (ngrams & 0xFF | 0x100)[:, None]
    shifts = np.arange(8, 0, -1)
    leaf_indices, nodes = pd.factorize(
        ((ngrams & ~0xFF)[:, None] | prefixed_bytes >> shifts).ravel()
    )
    bits = (prefixed_bytes >> (shifts - 1) & 1).ravel()
    bit_counts = np.bincount(
        bits * len(nodes) + leaf_indices, np.repeat(counts, 8), 2 * len(nodes)
    ).reshape(2, -1)
    return Level(nodes, bit_counts, None), leaf_indices, bits


def weight_levels(level: Level, num_levels: int) -> tuple[Level, np.ndarray, Mixture]:
    """Apply context-tree weighting to `num_levels` levels, bottom-up from `level`.

    Returns the next level up and, for each node of `level`, its ancestor there and the mixture along the path to it.
    """
    ancestors = np.arange(len(level.nodes))
    path_mixture = Mixture(np.zeros((2, len(ancestors))), np.ones(len(ancestors)))
    for _ in range(num_levels):
        log_kt = log_weighted = _log_kt_estimate(level.counts)
        child_weight = np.zeros(len(level.nodes))
        if level.log_children is not None:
            log_total = np.logaddexp(log_kt, level.log_children)
            log_weighted = log_total - math.log(2)
            child_weight = np.exp(level.log_children - log_total)
        weighted_kt = (
            (1 - child_weight) * (level.counts + 0.5) / (level.counts.sum(axis=0) + 1)
        )
        path_mixture = (
            Mixture(weighted_kt, child_weight).at(ancestors).then(path_mixture)
        )
        parents, nodes = pd.factorize(level.nodes >> 16 << 8 | level.nodes & 0xFF)
        counts = np.stack(
            [np.bincount(parents, row, len(nodes)) for row in level.counts]
        )
        level, ancestors = (
            Level(nodes, counts, np.bincount(parents, log_weighted, len(nodes))),
            parents[ancestors],
        )
    return level, ancestors, path_mixture


def _log_kt_estimate(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given counts of zeros and ones."""
    return (
        _log_gamma(counts + 0.5).sum(axis=0)
        - _log_gamma(counts.sum(axis=0) + 1)
        - math.log(math.pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma for multiples of 0.5, using a lookup table or Stirling's series for large values."""
    results = _LOG_GAMMA_OF_HALVES.take((2 * values).astype(np.int64), mode="clip")
    is_large = values >= _TABULATED / 2
    large = values[is_large]
    results[is_large] = (
        (large - 0.5) * np.log(large)
        - large
        + math.log(2 * math.pi) / 2
        + 1 / (12 * large)
    )
    return results
