"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and fixed landmark words.

Similarity is based on shared three-character subsequences, whose weights decay with each skipped character.
Obfuscations such as `idiiot` and `stuxpid` therefore stay close to the original words. The kernel is
normalised and then raised to a power, which keeps it positive definite and suppresses weak similarities.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import numpy as np

DECAY = 0.8
MAX_SKIPPED = 2
POWER = 3
# Offsets of a subsequence's second and third characters relative to its first.
_PATTERNS = [
    (second, third) for third in range(2, 3 + MAX_SKIPPED) for second in range(1, third)
]
_WORDS_PER_BATCH = 256
_SLOT_BITS = 17


def _iter_subsequences(
    words: Sequence[str],
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield word indices, subsequence codes and normalised weights for each batch of equal-length words."""
    length_at = list(map(len, words)).__getitem__
    for length, group in groupby(
        sorted(range(len(words)), key=length_at), key=length_at
    ):
        # Each word is padded with a space on both sides to mark its boundaries.
        triples = np.array(
            [(i, i + j, i + k) for j, k in _PATTERNS for i in range(length + 2 - k)]
        )
        weights = (DECAY ** (triples[:, 2] - triples[:, 0] - 2)).astype(np.float32)
        for indices in map(list, batched(group, _WORDS_PER_BATCH)):
            text = f" {'  '.join([words[index] for index in indices])} "
            characters = (
                np.frombuffer(text.encode("utf-32-le"), "<u4")
                .astype(np.int64)
                .reshape(len(indices), -1)
            )
            first, second, third = (
                characters.take(positions, axis=1) for positions in triples.T
            )
            codes = first << 42 | second << 21 | third
            yield indices, codes, weights / _lengths(codes, weights)[:, None]


def _lengths(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each word's L2 norm, sqrt(K(w, w)). Weights of identical subsequences are summed before squaring."""
    order = np.argsort(codes, axis=1)
    starts = np.flatnonzero(
        np.diff(np.take_along_axis(codes, order, axis=1), prepend=-1)
    )
    squares = np.add.reduceat(weights[order].ravel(), starts) ** 2
    return np.sqrt(np.bincount(starts // codes.shape[1], squares)).astype(np.float32)


def _slots(codes: np.ndarray) -> np.ndarray:
    """Map codes to slots with a multiplicative hash, used to reject most unknown subsequences without a search."""
    return codes * 0x1E3779B97F4A7C15 >> 64 - _SLOT_BITS & 2**_SLOT_BITS - 1


class LandmarkIndex:
    """An inverted index over the subsequences of the landmark words that other words are compared with."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        postings = sorted(
            (code, index, weight)
            for indices, codes, weights in _iter_subsequences(self.words)
            for index, word_codes, word_weights in zip(
                indices, codes.tolist(), weights.tolist()
            )
            for code, weight in zip(word_codes, word_weights)
        )
        # Append a sentinel greater than any real code, so binary search always returns a valid index.
        codes, self._holders, self._weights = map(
            np.array, zip(*postings, (2**63 - 1, 0, 0.0))
        )
        self._codes, self._starts, self._counts = np.unique(
            codes, return_index=True, return_counts=True
        )
        self._may_be_known = np.zeros(2**_SLOT_BITS, bool)
        self._may_be_known[_slots(self._codes)] = True

    def _batches(self, words: Sequence[str]) -> Iterator[tuple[list[int], np.ndarray]]:
        for indices, codes, weights in _iter_subsequences(words):
            candidates = np.flatnonzero(self._may_be_known[_slots(codes)])
            rows = np.searchsorted(self._codes, codes.take(candidates))
            counts = self._counts[rows] * (self._codes[rows] == codes.take(candidates))
            postings = np.arange(counts.sum()) + np.repeat(
                self._starts[rows] - (counts.cumsum() - counts), counts
            )
            pairs = (
                np.repeat(candidates // codes.shape[1] * len(self.words), counts)
                + self._holders[postings]
            )
            products = (
                np.repeat(weights.take(candidates), counts) * self._weights[postings]
            )
            cosines = np.bincount(
                pairs, products, len(indices) * len(self.words)
            ).astype(np.float32)
            yield indices, math.prod([cosines] * POWER).reshape(
                len(indices), len(self.words)
            )

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word, one column per landmark and values in [0, 1]."""
        matrix = np.empty((len(words), len(self.words)), np.float32)
        for indices, values in self._batches(words):
            matrix[indices] = values
        return matrix

    def weighted_sums(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Compute `kernel(words) @ weights` without holding the full matrix in memory."""
        sums = np.empty(len(words))
        for indices, values in self._batches(words):
            sums[indices] = np.einsum("ij,j->i", values, weights.astype(np.float32))
        return sums

    def nystroem_map(self) -> np.ndarray:
        """Return the Nystroem projection from `kernel` rows to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(float)
        )
        return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )
