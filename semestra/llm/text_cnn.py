"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in numpy.

A word's vector is the sum of its word and stem embeddings, so inflected forms share parameters.
Filters of several widths are convolved over the whole text, max-pooled, and passed to a logistic
output layer.

With max pooling, a single hash collision with an offensive word could misclassify a whole text.
Each bucket therefore stores the hash it was trained on, and any other word gets the zero vector.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from semestra.llm.arrays import sizes_to_offsets, mix64, concat_ranges, sigmoid
from semestra.llm.corpus import iter_chunk_slices
from semestra.llm.words import Words, find_words, hash_ngrams

# Embedding row 0 stays zero. It is reserved for padding and out-of-vocabulary words.
_UNKNOWN_ID = 0
_WORDS_PER_STEP = 2**13


class CnnConfig(NamedTuple):
    """Model architecture and training hyperparameters."""

    buckets: int = 2**18
    dimensions: int = 8
    stem_characters: tuple[int, ...] = (4, 6)
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    min_contexts: int = 3
    batch_texts: int = 32
    steps: int = 400
    learning_rate: float = 0.02
    embedding_rate: float = 0.1
    word_dropout: float = 0.2
    seed: int = 0


class TextCnn:
    """Text CNN whose parameter shapes are fixed by its config."""

    def __init__(self, config: CnnConfig):
        self.design = config
        self._owners = np.zeros(config.buckets, np.uint64)
        self._embeddings = np.zeros((config.buckets + 1, config.dimensions), np.float32)
        widths = np.repeat(config.widths, config.filters_per_width)
        # All filters are stored at the maximum width, with unused taps masked to zero.
        self._is_tap = (np.arange(widths.max())[:, None] < widths)[:, :, None]
        self._filters = np.zeros(
            (widths.max(), len(widths), config.dimensions), np.float32
        )
        self._thresholds = np.zeros(len(widths), np.float32)
        self._weights = np.zeros(len(widths), np.float32)
        self._bias = np.zeros(1, np.float32)

    @classmethod
    def trained(
        cls, texts: pa.Array, labels: np.ndarray, config: CnnConfig = CnnConfig()
    ) -> "TextCnn":
        """Train on whole texts. The model predicts the smoothed base rate if a class is missing."""
        model = cls(config)
        model._bias[:] = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
        if 0 < labels.sum() < len(labels):
            rng = np.random.default_rng(config.seed)
            model._initialise(_count_contexts(texts, labels, config), rng)
            model._descend(texts, labels, rng)
        return model

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text. Null text is treated as empty."""
        input_ids, bounds = self._padded_rows(find_words(texts))
        pooled, _ = self._pool(input_ids, bounds)
        return pa.array(sigmoid(self._log_odds(pooled).astype(float)))

    def _padded_rows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding ids per position, padded after each text, and the text bounds."""
        keys, word_ids = _keys(words, self.design)
        buckets = (keys % self.design.buckets).astype(np.int32)
        embedding_ids = np.where(
            self._owners[buckets] == keys, buckets + 1, _UNKNOWN_ID
        )
        bounds = sizes_to_offsets(words.counts + len(self._filters))
        input_ids = np.full((len(keys), bounds[-1]), _UNKNOWN_ID, np.int32)
        input_ids[:, concat_ranges(bounds[:-1], words.counts)] = embedding_ids[
            :, word_ids
        ]
        return input_ids, bounds

    def _pool(
        self, input_ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation per text, and the end position of that window."""
        n_taps, n_filters, _ = self._filters.shape
        pooled = np.full((len(bounds) - 1, n_filters), -np.inf, np.float32)
        positions = np.zeros(pooled.shape, np.int64)
        for first in range(0, bounds[-1], _WORDS_PER_STEP):
            end = min(first + _WORDS_PER_STEP, bounds[-1])
            # Negative indices wrap around into the last text's padding.
            vectors = self._vectors(input_ids[:, np.arange(first - n_taps + 1, end)]).T
            shifted = (
                vectors[:, n_taps - 1 - lag :][:, : end - first]
                for lag in range(n_taps)
            )
            feature_maps = sum(
                tap @ window for tap, window in zip(self._filters, shifted)
            )
            for row in range(
                bounds.searchsorted(first, "right") - 1, bounds.searchsorted(end)
            ):
                start = max(bounds[row], first)
                activations = feature_maps[:, start - first : bounds[row + 1] - first]
                argmax = activations.argmax(axis=1)
                max_values = activations[np.arange(n_filters), argmax]
                positions[row] = np.where(
                    max_values > pooled[row], start + argmax, positions[row]
                )
                pooled[row] = np.maximum(max_values, pooled[row])
        return pooled, positions

    def _vectors(self, input_ids: np.ndarray) -> np.ndarray:
        return self._embeddings.take(input_ids, axis=0).sum(axis=0)

    def _log_odds(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled - self._thresholds, 0) @ self._weights + self._bias

    def _initialise(self, counts: pd.DataFrame, rng: np.random.Generator) -> None:
        """Initialise randomly, adding each term's association with label 1 to dimension 0.

        Gradients flow only through the windows selected by max pooling. Without this warm start,
        a single predictive word among thousands would rarely be found.
        """
        counts = counts.assign(
            evidence=_compute_positive_posterior(counts["positive"], counts["contexts"])
        )
        counts = counts[counts["contexts"] >= self.design.min_contexts]
        ranked = counts.sort_values(["evidence", "contexts"], ascending=False)
        buckets, best_idx = np.unique(
            ranked.index % self.design.buckets, return_index=True
        )
        self._owners[buckets] = ranked.index[best_idx]
        self._embeddings[buckets + 1] = rng.normal(
            0, 0.02, (len(best_idx), self.design.dimensions)
        )
        self._embeddings[buckets + 1, 0] += ranked["evidence"].to_numpy()[best_idx]
        self._filters[:] = rng.normal(0, 0.2, self._filters.shape) * self._is_tap
        self._filters[0, ::2, 0] = 1
        self._weights[:] = np.abs(rng.normal(0, 0.3, len(self._weights)))

    def _descend(
        self, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run mini-batch gradient descent: Adam for the dense layers, SGD for the embeddings."""
        config, examples = self.design, []
        for chunk in iter_chunk_slices(texts):
            input_ids, bounds = self._padded_rows(find_words(texts[chunk]))
            examples += np.split(input_ids, bounds[1:-1], axis=1)
        dense_params = [self._filters, self._thresholds, self._weights, self._bias]
        adam_m, adam_v = (
            [np.zeros_like(param) for param in dense_params] for _ in range(2)
        )
        for step in range(1, config.steps + 1):
            batch = rng.integers(len(examples), size=config.batch_texts)
            input_ids = np.concatenate([examples[i] for i in batch], axis=1)
            input_ids *= rng.random(input_ids.shape[1]) >= config.word_dropout
            bounds = sizes_to_offsets([examples[i].shape[1] for i in batch])
            grads, active_ids, grad_vectors = self._gradients(
                input_ids, bounds, labels[batch]
            )
            lr_scale = min(1, 2 * (1 - step / config.steps))
            for param, grad, m, v in zip(dense_params, grads, adam_m, adam_v):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                direction = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-4)
                param -= lr_scale * config.learning_rate * direction
            for ids in active_ids:
                np.subtract.at(
                    self._embeddings,
                    ids,
                    lr_scale * config.embedding_rate * grad_vectors,
                )
            self._embeddings[_UNKNOWN_ID] = 0

    def _gradients(
        self, input_ids: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> tuple:
        """Compute mean log loss gradients for the dense layers and the max-pooled word vectors."""
        pooled, positions = self._pool(input_ids, bounds)
        errors = (sigmoid(self._log_odds(pooled)) - labels).astype(np.float32) / len(
            labels
        )
        hidden = np.maximum(pooled - self._thresholds, 0)
        grad_pooled = errors[:, None] * self._weights * (hidden > 0)
        active_ids = input_ids[
            :, positions - np.arange(len(self._filters))[:, None, None]
        ]
        grad_filters = (
            np.einsum("tf,ktfd->kfd", grad_pooled, self._vectors(active_ids))
            * self._is_tap
        )
        grad_vectors = np.einsum("tf,kfd->ktfd", grad_pooled, self._filters)
        grads = [
            grad_filters,
            -grad_pooled.sum(axis=0),
            errors @ hidden,
            errors.sum(keepdims=True),
        ]
        return grads, active_ids, grad_vectors


def _keys(words: Words, config: CnnConfig) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the distinct words and their stems, and each word's index into them."""
    word_ids, hashes = pd.factorize(words.hashes())
    positions = np.empty(len(hashes), np.int64)
    positions[word_ids] = np.arange(len(word_ids))
    distinct = words._replace(
        starts=words.starts[positions], ends=words.ends[positions]
    )
    stems = [
        mix64(distinct.stems(size).hashes() + size) for size in config.stem_characters
    ]
    return np.stack([hashes, *stems]), word_ids


def _count_contexts(
    texts: pa.Array, labels: np.ndarray, config: CnnConfig
) -> pd.DataFrame:
    """Count each key's distinct contexts (previous and next word), in total and for label 1.

    Counting contexts rather than texts stops duplicated passages from inflating the evidence.
    """
    partial_counts = []
    for label in (0, 1):
        class_texts = texts.filter(labels == label)
        seen = np.empty(0, np.uint64)
        for chunk in iter_chunk_slices(class_texts):
            keys, word_ids = _keys(find_words(class_texts[chunk]), config)
            trigram_hashes = hash_ngrams(np.pad(keys[0, word_ids], 1), 3)
            contexts, first_idx = np.unique(trigram_hashes, return_index=True)
            is_new = seen.searchsorted(contexts) == seen.searchsorted(contexts, "right")
            seen = np.sort(np.concatenate([seen, contexts[is_new]]), kind="stable")
            counts = np.tile(
                np.bincount(word_ids[first_idx[is_new]], minlength=keys.shape[1]),
                len(keys),
            )
            columns = {"contexts": counts, "positive": counts * label}
            partial_counts.append(pd.DataFrame(columns, index=keys.ravel()))
    return pd.concat(partial_counts).groupby(level=0).sum()


def _compute_positive_posterior(positive: pd.Series, contexts: pd.Series) -> pd.Series:
    """Return the posterior probability that a term predicts label 1 (90%+ vs. the base rate)."""
    base_rate = (positive.sum() + 1) / (contexts.sum() + 2)
    predictive_rate = 1 - 0.1 * (1 - base_rate)
    log_ratio = positive * np.log(predictive_rate / base_rate) + (
        contexts - positive
    ) * np.log(0.1)
    return sigmoid(log_ratio - np.log(len(contexts) + 1)).round(3)
