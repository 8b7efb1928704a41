"""A gap-weighted subsequence kernel between words (Lodhi et al., 2002), with Nyström landmarks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from selvedge.llm.sentences import Sentences

_LETTERS_PER_BLOCK = 1 << 12


class SubsequenceKernel:
    """Compares words with a fixed list of landmark words by their common three-character subsequences.

    Words are padded with a space at both ends. A subsequence is weighted by ``decay`` for each character it skips, so
    a word with inserted letters stays similar to the original. The kernel is the cosine similarity of these weights
    raised to ``power``, which keeps weak similarities between unrelated words from accumulating over a sentence.

    Subsequences are never enumerated. Those centred on one letter are the outer product of the decayed character
    counts to its left and right, so a pair of middle letters contributes the product of two inner products.
    """

    def __init__(self, landmarks: Sequence[str], decay: float, power: int):
        self.landmarks = list(landmarks)
        self._decay, self._power = decay, power
        self._alphabet = np.unique(_code_points(["".join(landmarks)]))
        batches = [
            (*self._contexts(chars), np.tile(indices, len(chars) - 2))
            for indices, chars in _batch_by_length(landmarks)
        ]
        letters, *fields = map(np.concatenate, zip(*batches))
        self._by_letter = {
            letter: _LetterContexts(
                *(field[letters == letter] for field in fields), len(landmarks)
            )
            for letter in np.unique(letters).tolist()
        }

    def __call__(
        self, words: Sequence[str], weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the word-by-landmark kernel matrix, or its weighted row sums if ``weights`` is given."""
        result = np.zeros(
            (len(words), len(self.landmarks)) if weights is None else len(words),
            np.float32,
        )
        # Row 0 stays zero for letters absent from all landmarks. Reusing the buffer avoids most memory traffic.
        buffer = np.zeros(
            (
                1 + _LETTERS_PER_BLOCK + max(map(len, words), default=0),
                len(self.landmarks),
            ),
            np.float32,
        )
        for indices, chars in _batch_by_length(words):
            letters, left, right = self._contexts(chars)
            buffer_rows, offset = np.zeros(len(letters), np.int64), 1
            for letter in self._by_letter.keys() & letters.tolist():
                matches = np.flatnonzero(letters == letter)
                self._by_letter[letter].compare(
                    left[matches],
                    right[matches],
                    buffer[offset : offset + len(matches)],
                )
                buffer_rows[matches] = np.arange(offset, offset + len(matches))
                offset += len(matches)
            values = (
                sum(buffer[rows] for rows in buffer_rows.reshape(-1, len(indices)))
                ** self._power
            )
            result[indices] = values if weights is None else values @ weights
        return result

    def nystrom_projection(self) -> np.ndarray:
        """Return the projection from landmark kernel values to features whose inner products approximate the kernel."""
        return _compute_projection(self(self.landmarks))

    def _contexts(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the middle letters of equal-length words with left and right counts, scaled to unit norm per word."""
        length, n_words = chars.shape
        positions = np.arange(length)
        left_decay = np.tril(
            self._decay ** (np.abs(positions[:, None] - positions) - 1.0), -1
        ).astype(np.float32)
        decays = left_decay[1:-1], left_decay.T[1:-1]
        matches = (chars[:, None] == chars).astype(np.float32).reshape(length, -1)
        left_gram, right_gram = (
            decay @ (decay @ matches).reshape(-1, length, n_words) for decay in decays
        )
        norms = np.sqrt(
            (
                matches.reshape(length, length, n_words)[1:-1, 1:-1]
                * left_gram
                * right_gram
            ).sum(axis=(0, 1))
        )
        scaled_one_hot = (
            (chars[:, :, None] == self._alphabet) / np.sqrt(norms)[:, None]
        ).reshape(length, -1)
        return chars[1:-1].ravel(), *(
            (decay @ scaled_one_hot).reshape(-1, len(self._alphabet))
            for decay in decays
        )


class PairKernel:
    """Compares bigrams with two-word landmarks by multiplying the first-word and second-word kernels."""

    def __init__(self, landmarks: Sequence[str], decay: float, power: int):
        self.landmarks = list(landmarks)
        self._sides = [
            SubsequenceKernel(words, decay, power)
            for words in zip(*map(str.split, landmarks))
        ]

    def __call__(self, sentences: Sentences) -> Iterator[np.ndarray]:
        """Yield the per-sentence sums of kernel values for each landmark."""
        if self.landmarks:
            first_ids, second_ids, sentence_ids = sentences.neighbours()
            for left, right in zip(
                *(kernel(sentences.vocabulary).T.copy() for kernel in self._sides)
            ):
                yield np.bincount(
                    sentence_ids,
                    left[first_ids] * right[second_ids],
                    minlength=len(sentences.text),
                )

    def nystrom_projection(self) -> np.ndarray:
        if not self.landmarks:
            return np.zeros((0, 0))
        return _compute_projection(
            np.multiply(*(kernel(kernel.landmarks) for kernel in self._sides))
        )


def _compute_projection(gram_matrix: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix.astype(np.float64))
    is_significant = eigenvalues > 1e-5 * eigenvalues.max()
    return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])


class _LetterContexts:
    """The contexts of one letter in the landmarks, grouped by occurrence rank (first, second, and so on).

    Each group orders landmarks by descending occurrence count, so the groups can be summed using only slices.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        landmark_ids: np.ndarray,
        n_landmarks: int,
    ):
        counts = np.bincount(landmark_ids)
        occurrence_ranks = np.tril(landmark_ids[:, None] == landmark_ids, -1).sum(
            axis=1
        )
        order = np.lexsort([landmark_ids, -counts[landmark_ids], occurrence_ranks])
        # Pad with a zero column for landmarks that do not contain this letter.
        self._left, self._right = (
            np.pad(context[order].T, [(0, 0), (0, 1)]) for context in (left, right)
        )
        self._group_ends = np.cumsum(np.bincount(occurrence_ranks)).tolist()
        self._columns = np.full(n_landmarks, len(landmark_ids))
        self._columns[landmark_ids[order[: self._group_ends[0]]]] = np.arange(
            self._group_ends[0]
        )

    def compare(self, left: np.ndarray, right: np.ndarray, out: np.ndarray) -> None:
        """Write to ``out`` each occurrence's contribution to its word's cosine similarity with each landmark."""
        products = left @ self._left
        products *= right @ self._right
        for start, end in pairwise(self._group_ends):
            products[:, : end - start] += products[:, start:end]
        products.take(self._columns, axis=1, out=out, mode="clip")


def _batch_by_length(words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and code points of bounded batches of equal-length words.

    Empty words are skipped, since they have zero similarity to every word.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths[lengths > 0]):
        bucket = np.flatnonzero(lengths == length)
        for indices in np.array_split(
            bucket, min(len(bucket), 1 + len(bucket) * length // _LETTERS_PER_BLOCK)
        ):
            yield indices, _code_points([words[index] for index in indices.tolist()])


def _code_points(words: list[str]) -> np.ndarray:
    """Return a code point matrix with one column per word, padded with a space at both ends."""
    return (
        np.frombuffer(f" {'  '.join(words)} ".encode("utf-32-le"), "<u4")
        .reshape(len(words), -1)
        .T.copy()
    )
