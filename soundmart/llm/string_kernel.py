"""A word-level SVM with a subsequence string kernel, approximated using Nyström landmarks.

The kernel (Lodhi et al., 2002) compares two words by their shared three-character subsequences, contiguous or not.
A subsequence's weight decays with its span, so a word with an inserted character remains similar to the original.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd

_CODE_POINT_BITS = 21
_SUBSEQUENCES_PER_BATCH = 2**17
_MAX_NEWTON_STEPS = 30

# Drop components with near-zero eigenvalues from the feature space, as the landmarks barely vary along them.
_MIN_EIGENVALUE = 1e-6


@dataclass(frozen=True)
class SubsequenceKernel:
    """Subsequence kernel normalised to a self-similarity of 1. Each subsequence is weighted by `decay ** span`.

    Words are padded with spaces to distinguish their first and last characters from interior ones.
    """

    decay: float = 0.7

    def features(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (word indices, subsequence keys, weights) for batches of equal-length words, with one row per word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths[lengths > 0]).tolist():
            first, middle, last = np.array(list(combinations(range(length + 2), 3))).T
            word_indices = np.flatnonzero(lengths == length)
            for batch in np.array_split(
                word_indices,
                len(word_indices) * len(first) // _SUBSEQUENCES_PER_BATCH + 1,
            ):
                padded = "".join(
                    [f" {words[index]} " for index in batch.tolist()]
                ).encode("utf-32-le")
                characters = (
                    np.frombuffer(padded, np.uint32)
                    .astype(np.int64)
                    .reshape(len(batch), -1)
                )
                keys = (characters << 2 * _CODE_POINT_BITS).take(first, axis=1)
                keys |= (characters << _CODE_POINT_BITS).take(middle, axis=1)
                keys |= characters.take(last, axis=1)
                yield batch, keys, np.outer(
                    self._with_itself(characters) ** -0.5, self.decay ** (last - first)
                )

    def _with_itself(self, characters: np.ndarray) -> np.ndarray:
        """Compute each word's unnormalised self-similarity.

        Sums, over all matching character pairs, the product of the decay-weighted matches before and after the pair.
        """
        positions = np.arange(characters.shape[1])
        decays = np.tril(
            self.decay ** np.abs(positions[:, None] - positions), -1
        ).astype(np.float32)
        matches = (characters[:, :, None] == characters[:, None, :]).astype(np.float32)
        return (
            matches * (decays @ matches @ decays.T) * (decays.T @ matches @ decays)
        ).sum(axis=(1, 2))


@dataclass(frozen=True)
class WordClassifier:
    """A trained SVM, stored as one weight per landmark subsequence plus a trailing 0 for unknown subsequences."""

    kernel: SubsequenceKernel
    subsequences: pd.Index
    weights: np.ndarray
    bias: float

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's decision value. Values above 0 indicate the positive class."""
        margins = np.full(len(words), self.bias)
        for batch, keys, values in self.kernel.features(words):
            weights = self.weights[self.subsequences.get_indexer(keys.ravel())].reshape(
                keys.shape
            )
            margins[batch] += np.einsum("ij,ij->i", weights, values)
        return margins


class Landmarks:
    """Landmark words whose linear span approximates the kernel's feature space (Williams and Seeger, 2001)."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]):
        features = list(kernel.features(words))
        self._kernel = kernel
        self._subsequences = pd.Index(
            sorted({key for _, keys, _ in features for key in keys.flat}), np.int64
        )
        self._features = np.zeros((len(self._subsequences) + 1, len(words)), np.float32)
        for batch, keys, values in features:
            np.add.at(self._features, (self._places(keys), batch[:, None]), values)
        eigenvalues, eigenvectors = np.linalg.eigh(self.similarities(words))
        component_mask = eigenvalues > _MIN_EIGENVALUE
        self._whitening = eigenvectors[:, component_mask] / np.sqrt(
            eigenvalues[component_mask]
        )

    def similarities(self, words: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between `words` and the landmarks."""
        kernel_matrix = np.zeros((len(words), self._features.shape[1]))
        for batch, keys, values in self._kernel.features(words):
            for index, feature_indices, weights in zip(
                batch, self._places(keys), values.astype(np.float32)
            ):
                kernel_matrix[index] = weights @ self._features[feature_indices]
        return kernel_matrix

    def fit(
        self, words: Sequence[str], is_positive: np.ndarray, costs: np.ndarray
    ) -> WordClassifier:
        """Fit an L2-regularised SVM with squared hinge loss, using `costs` as sample weights."""
        features = np.column_stack(
            [self.similarities(words) @ self._whitening, np.ones(len(words))]
        )
        solution = _fit_squared_hinge_svm(
            features, np.where(is_positive, 1.0, -1.0), costs
        )
        weights = self._features @ (self._whitening @ solution[:-1]).astype(np.float32)
        return WordClassifier(
            self._kernel,
            self._subsequences,
            weights.astype(np.float64),
            float(solution[-1]),
        )

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return self._subsequences.get_indexer(keys.ravel()).reshape(keys.shape)


def _fit_squared_hinge_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Solve the primal by Newton's method: refit a ridge regression on margin violators until that set is stable."""
    active = np.ones(len(features), bool)
    for _ in range(_MAX_NEWTON_STEPS):
        weighted = features[active].T * costs[active]
        solution = np.linalg.solve(
            weighted @ features[active] + np.eye(features.shape[1]),
            weighted @ labels[active],
        )
        previous_active = active
        active = labels * (features @ solution) < 1
        if (active == previous_active).all():
            break
    return solution
