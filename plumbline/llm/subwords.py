"""A fastText-style bag-of-subwords text classifier (Joulin et al. and Bojanowski et al., 2017).

Words are split into character n-grams, each n-gram is hashed to a row of an embedding table, and a text is represented
by the mean of its embeddings. A linear softmax layer classifies that mean, and both layers are trained jointly. This
generalises to unseen misspellings, which still share many n-grams with the original word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumbline.llm.batches import code_points, mix64

SHORTEST_GRAM, LONGEST_GRAM = 3, 5
BUCKET_BITS = 19
DIMENSIONS = 8
# Smoothing pseudo-count: a mean over few distinct words is noisy, so shrink it toward zero.
NEUTRAL_WORDS = 50


class SubwordBags:
    """Sparse matrix of normalised n-gram counts, texts by `buckets`. N-grams are extracted once per distinct word."""

    def __init__(self, texts: pa.Array):
        tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
        words = pc.dictionary_encode(tokens.values)
        self._n_texts = len(texts)
        self._n_words = len(words.dictionary)
        self._text_of_use = np.repeat(
            np.arange(len(texts)), tokens.value_lengths().to_numpy()
        )
        self._word_of_use = words.indices.to_numpy().astype(np.int64)

        # Pad with spaces to mark word boundaries.
        chars = code_points(
            "".join(
                f" {word} " for word in words.dictionary.to_numpy(zero_copy_only=False)
            )
        )
        char_word_ids = np.repeat(
            np.arange(self._n_words), pc.utf8_length(words.dictionary).to_numpy() + 2
        )
        hashes = np.zeros(len(chars) + 1, np.uint64)
        buckets = []
        ngram_word_ids = []
        for length in range(1, LONGEST_GRAM + 1):
            hashes = mix64(hashes[:-1] + chars[length - 1 :])
            if length >= SHORTEST_GRAM:
                valid_starts = np.flatnonzero(
                    char_word_ids[: len(hashes)] == char_word_ids[length - 1 :]
                )
                buckets.append(
                    (hashes[valid_starts] >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
                )
                ngram_word_ids.append(char_word_ids[valid_starts])
        ngram_buckets = np.concatenate(buckets)
        self._word_of_gram = np.concatenate(ngram_word_ids)
        is_active = np.zeros(2**BUCKET_BITS, bool)
        bucket_to_column = np.empty(2**BUCKET_BITS, np.int64)
        is_active[ngram_buckets] = True
        self.buckets = np.flatnonzero(is_active)
        bucket_to_column[self.buckets] = np.arange(len(self.buckets))
        self._column_of_gram = bucket_to_column[ngram_buckets]

        text_word_keys = np.sort(self._text_of_use << 32 | self._word_of_use)
        n_distinct_words = np.bincount(
            text_word_keys[np.diff(text_word_keys, prepend=-1) > 0] >> 32,
            minlength=len(texts),
        )
        ngram_counts = self._sum_by_text(
            np.bincount(self._word_of_gram, minlength=self._n_words)
        )
        self._sizes = np.maximum(ngram_counts, 1) * (
            1 + NEUTRAL_WORDS / np.maximum(n_distinct_words, 1)
        )

    def mean(self, bucket_values: np.ndarray) -> np.ndarray:
        """Each text's mean of a value for each of the `buckets`; 0 for a text without words."""
        word_values = np.bincount(
            self._word_of_gram, bucket_values[self._column_of_gram], self._n_words
        )
        return self._sum_by_text(word_values) / self._sizes

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of `mean`, distributing each text's value across its buckets."""
        word_values = np.bincount(
            self._word_of_use,
            (text_values / self._sizes)[self._text_of_use],
            self._n_words,
        )
        return np.bincount(
            self._column_of_gram, word_values[self._word_of_gram], len(self.buckets)
        )

    def _sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._text_of_use, word_values[self._word_of_use], self._n_texts
        )


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    `evidence` is a threshold on a bucket's gradient signal-to-noise ratio: the norm of its summed gradients over the
    root of their summed squares, about 1 per epoch for noise. The bucket's embedding is damped until the ratio
    reaches the threshold, to keep rare n-grams from overfitting to individual texts.
    """

    steps: int = 400
    texts_per_class: int = 16
    embedding_rate: float = 200.0
    output_rate: float = 0.3
    evidence: float = 4.0
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """Model parameters: the embedding table, and the softmax weights and biases with one column per class."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, bags: SubwordBags) -> np.ndarray:
        """Return class probabilities, one row per text. Mean pooling is linear, so embeddings are projected first."""
        embeddings = self.embeddings.take(bags.buckets, axis=0)
        logits = (
            np.column_stack(
                [bags.mean(embeddings @ column) for column in self.weights.T]
            )
            + self.biases
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    texts: pa.Array, labels: np.ndarray, n_classes: int, training: Training = Training()
) -> SubwordClassifier:
    """Train a classifier by minimising cross-entropy with AdaGrad, on batches balanced across the observed classes.

    With no training texts, the model predicts a uniform distribution.
    """
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.standard_normal((DIMENSIONS, n_classes), np.float32)
    biases = np.zeros(n_classes)
    model = SubwordClassifier(embeddings, weights, biases)
    indices_by_class = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    grad_sums = np.zeros_like(embeddings)
    grad_sq_sums = np.full(len(embeddings), 1e-8, np.float32)
    weight_grad_sq_sum = bias_grad_sq_sum = 1e-12

    for step in range(training.steps if indices_by_class else 0):
        batch = np.concatenate(
            [
                rng.choice(indices, training.texts_per_class)
                for indices in indices_by_class
            ]
        )
        bags = SubwordBags(texts.take(batch))
        errors = model.probabilities(bags) - np.eye(n_classes)[labels[batch]]
        buckets = bags.buckets
        bucket_errors = np.column_stack(
            [bags.spread(column) for column in errors.T]
        ).astype(np.float32)
        embedding_grads = bucket_errors @ weights.T
        weight_grad = embeddings.take(buckets, axis=0).T @ bucket_errors
        bias_grad = errors.sum(axis=0)

        grad_sums[buckets] = updated_sums = (
            grad_sums.take(buckets, axis=0) + embedding_grads
        )
        grad_sq_sums[buckets] += _squared_lengths(embedding_grads)
        direction = updated_sums / np.sqrt(grad_sq_sums[buckets, None])
        snr_squared = _squared_lengths(direction)[:, None]
        epochs = 1 + step * training.texts_per_class / min(map(len, indices_by_class))
        damping = np.square(snr_squared / (snr_squared + training.evidence**2 * epochs))
        embeddings[buckets] = -training.embedding_rate * damping * direction

        weight_grad_sq_sum += np.square(weight_grad).sum()
        bias_grad_sq_sum += np.square(bias_grad).sum()
        weights -= training.output_rate * weight_grad / np.sqrt(weight_grad_sq_sum)
        biases -= training.output_rate * bias_grad / np.sqrt(bias_grad_sq_sum)
    return model


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
