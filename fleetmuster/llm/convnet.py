"""A convolutional text classifier (Kim, 2014) over hashed word embeddings (Svenstrup, Hansen and Winther, 2017).

A word's vector is the sum of several embedding table rows: two hashed from the whole word, to limit the impact of a
collision, and the rest from its prefixes, so that inflected forms share weights. Filters of several widths are
convolved over the vectors, and k-max pooling keeps each filter's top responses per text, which distinguishes an
isolated match from repeated ones. The pooled features feed a logistic output layer.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fleetmuster.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_chunk_slices,
    concat_ranges,
    sigmoid,
)
from fleetmuster.llm.texts import WORDLIKE, TextBatch

TABLE_BITS = 20
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3, 4)
FILTERS_PER_WIDTH = 6
MAXIMA_PER_FILTER = 3
STEM_BYTES = (4, 5, 6, 7)
ROWS_PER_WORD = 2 + len(STEM_BYTES)

BATCH_SIZE = 32
STEPS = 200
# Learning rates: Adam for the filters and output layer, plain SGD for the embeddings.
DENSE_LEARNING_RATE = 0.01
EMBEDDING_LEARNING_RATE = 0.1
# An embedding row with this document frequency is initialized to half its log-count ratio.
SHRINKAGE_PRIOR_COUNT = 4

_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_WORDS_PER_CHUNK = 1 << 14
# Every filter is padded to the maximum kernel width, with weights beyond its own width masked to zero.
_KERNEL_MASK = (
    np.arange(_MAX_KERNEL_WIDTH * EMBEDDING_DIM)
    < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None] * EMBEDDING_DIM
)


def hash_words(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding row indices of every word in `texts`, and each text's word offset."""
    words = texts.lower().words(WORDLIKE)
    word_hashes = words.hashes()
    hashes = [
        word_hashes,
        word_hashes,
        *(words.hashes(prefix_bytes) for prefix_bytes in STEM_BYTES),
    ]
    embedding_ids = [
        (mix64(values, seed) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)
        for seed, values in enumerate(hashes)
    ]
    return np.column_stack(embedding_ids), words.offsets


@dataclass(frozen=True)
class ConvNet:
    """A convolutional text classifier and its weights."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        embedding_ids: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        seed: int = 0,
    ) -> ConvNet:
        """Train on the output of `hash_words`, sampling texts in proportion to their weights within each class.

        With only one class, the model always favors that class. With no training data, it favors label 0.
        """
        rng = np.random.default_rng(seed)
        model = cls(
            np.zeros((1 << TABLE_BITS, EMBEDDING_DIM), np.float32),
            (rng.normal(0, 0.2, _KERNEL_MASK.shape) * _KERNEL_MASK).astype(np.float32),
            np.full((len(_KERNEL_MASK), 1), 0.1, np.float32),
            np.zeros((len(_KERNEL_MASK), MAXIMA_PER_FILTER), np.float32),
            np.zeros(1, np.float32),
        )
        class_weights = np.bincount(labels, weights, 2)
        if not class_weights.all():
            model.output_bias[0] = np.log(
                (class_weights[1] + 0.5) / (class_weights[0] + 1)
            )
            return model
        model.embeddings[:, 0], self_contributions = _compute_log_count_ratios(
            embedding_ids, offsets, labels, weights
        )
        dense_params = [
            model.filters,
            model.filter_biases,
            model.output,
            model.output_bias,
        ]
        first_moments, second_moments = (
            [np.zeros_like(param) for param in dense_params] for _ in range(2)
        )
        lengths = np.diff(offsets)
        batches = rng.choice(
            len(labels), (STEPS, BATCH_SIZE), p=weights / class_weights[labels] / 2
        )
        for step, batch in enumerate(batches, start=1):
            word_indices = concat_ranges(offsets[batch], lengths[batch])
            gradients = model._descend(
                embedding_ids[word_indices],
                lengths_to_offsets(lengths[batch]),
                labels[batch],
                self_contributions[word_indices],
            )
            for param, gradient, m, v in zip(
                dense_params, gradients, first_moments, second_moments, strict=True
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                param -= (
                    DENSE_LEARNING_RATE
                    * m
                    / (1 - 0.9**step)
                    / (np.sqrt(v / (1 - 0.99**step)) + 1e-4)
                )
        return model

    def predict(self, texts: TextBatch) -> np.ndarray:
        """Return the probability of label 1 for each text, assuming equal class priors."""
        embedding_ids, offsets = hash_words(texts)
        lengths = np.diff(offsets)
        logits = np.zeros(len(texts))
        for chunk in iter_chunk_slices(lengths + _MAX_KERNEL_WIDTH, _WORDS_PER_CHUNK):
            windows, bounds, _ = self._windows(
                embedding_ids[offsets[chunk.start] : offsets[chunk.stop]],
                lengths_to_offsets(lengths[chunk]),
            )
            feature_maps = self.filters @ np.ascontiguousarray(windows).T
            for start, stop in pairwise(bounds.tolist()):
                feature_maps[:, start:stop].partition(-MAXIMA_PER_FILTER)
            pooled = np.sort(
                feature_maps[:, bounds[1:, None] - 1 - np.arange(MAXIMA_PER_FILTER)]
            ).swapaxes(0, 1)
            logits[chunk] = self._weigh(pooled)[1]
        return sigmoid(logits)

    def _weigh(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ReLU activations and logits per text, given each filter's `pooled` maxima in ascending order."""
        activations = np.maximum(pooled + self.filter_biases, 0)
        return (
            activations,
            (activations * self.output).sum(axis=(1, 2)) + self.output_bias,
        )

    def _windows(
        self,
        embedding_ids: np.ndarray,
        offsets: np.ndarray,
        self_contributions: np.ndarray | float = 0.0,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sliding windows of `_MAX_KERNEL_WIDTH` vectors, the padded text bounds, and each word's position.

        Every text is zero-padded on both sides, so no window spans two texts.
        """
        padding = _MAX_KERNEL_WIDTH - 1
        bounds = offsets + 2 * padding * np.arange(len(offsets))
        positions = np.arange(len(embedding_ids)) + padding * (
            2 * offsets_to_segment_ids(offsets) + 1
        )
        vectors = np.zeros((bounds[-1] + padding, EMBEDDING_DIM), np.float32)
        vectors[positions] = sum(
            self.embeddings.take(column, axis=0) for column in embedding_ids.T
        )
        vectors[positions, 0] -= self_contributions
        return (
            sliding_window_view(vectors.ravel(), _MAX_KERNEL_WIDTH * EMBEDDING_DIM)[
                ::EMBEDDING_DIM
            ],
            bounds,
            positions,
        )

    def _descend(
        self,
        embedding_ids: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        self_contributions: np.ndarray,
    ) -> list[np.ndarray]:
        """Update the embeddings with one SGD step on the batch's log loss, and return the dense parameter gradients."""
        windows, bounds, positions = self._windows(
            embedding_ids, offsets, self_contributions
        )
        feature_maps = self.filters @ np.ascontiguousarray(windows).T
        top_k = range(-MAXIMA_PER_FILTER, 0)
        pool_indices = np.stack(
            [
                start + feature_maps[:, start:stop].argpartition(top_k)[:, top_k]
                for start, stop in pairwise(bounds)
            ]
        )
        activations, logits = self._weigh(
            feature_maps[np.arange(len(feature_maps))[:, None], pool_indices]
        )
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_pooled = (
            grad_logits[:, None, None] * self.output * (activations > 0)
        ).astype(np.float32)

        position_to_word = np.full(bounds[-1] + _MAX_KERNEL_WIDTH, -1)
        position_to_word[positions] = np.arange(len(embedding_ids))
        word_indices = position_to_word[
            pool_indices[..., None] + np.arange(_MAX_KERNEL_WIDTH)
        ]
        grad_words = (grad_pooled[..., None] * self.filters[:, None]).reshape(
            *word_indices.shape, EMBEDDING_DIM
        )
        np.subtract.at(
            self.embeddings,
            embedding_ids[word_indices[word_indices >= 0]],
            EMBEDDING_LEARNING_RATE * grad_words[word_indices >= 0][:, None],
        )
        return [
            np.einsum("tfm,tfmw->fw", grad_pooled, windows[pool_indices])
            * _KERNEL_MASK,
            grad_pooled.sum(axis=(0, 2))[:, None],
            np.einsum("t,tfm->fm", grad_logits, activations),
            grad_logits.sum(keepdims=True),
        ]


def _compute_log_count_ratios(
    embedding_ids: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each embedding row's log-count ratio between the two classes, shrunk toward 0 for rare rows.

    Max pooling backpropagates to only a few words per text. Initializing with these ratios makes it select predictive
    words immediately instead of overfitting to rare ones. Also returns the part of each word's ratios contributed by
    its own text. Training subtracts it to avoid target leakage, since unseen texts have no such contribution.
    """
    spans = [slice(start, stop) for start, stop in pairwise(offsets)]
    doc_counts = np.zeros((2, 1 << TABLE_BITS), np.float32)
    for span, label, weight in zip(spans, labels, weights, strict=True):
        doc_counts[label, embedding_ids[span]] += weight
    prior = (doc_counts.sum(axis=1, keepdims=True) + 1) / (doc_counts.sum() + 2)

    def compute_ratios(counts: np.ndarray) -> np.ndarray:
        smoothed = counts / prior + 1
        totals = counts[0] + counts[1]
        return (
            np.log(smoothed[1] / smoothed[0])
            * totals
            / (totals + SHRINKAGE_PRIOR_COUNT)
            / ROWS_PER_WORD
        )

    log_ratios = compute_ratios(doc_counts)
    self_contributions = np.zeros(len(embedding_ids), np.float32)
    for span, label in zip(spans, labels, strict=True):
        for column in embedding_ids[span].T:
            # Leave out the text and its duplicates, whose weights sum to one.
            leave_one_out_counts = doc_counts.take(column, axis=1)
            leave_one_out_counts[label] = np.maximum(leave_one_out_counts[label] - 1, 0)
            self_contributions[span] += log_ratios.take(column) - compute_ratios(
                leave_one_out_counts
            )
    return log_ratios, self_contributions
