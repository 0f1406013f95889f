"""A gapped subsequence kernel on words, and a support vector machine with Nyström landmarks.

Two words are alike when they share ordered triples of letters, also with other letters in
between; a triple counts less the further it is spread. The kernel has an explicit feature for
each triple, so a trained machine folds into one table of triple weights, and scoring a word
takes a lookup per triple instead of a comparison with each landmark.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np

#: Weight lost for each further character that a triple spans.
DECAY = 0.4

#: Longer words are scored by overlapping parts of this length.
PART_LETTERS = 14

_LETTERS = 32
_LOOKALIKES = str.maketrans("013457@$!|", "oieastasil")


def fold(word: str) -> str:
    """A word's letters: lower case, without accents, digits and signs read as the letters they resemble.

    Signs at the word's ends are punctuation and are dropped; so is all else that is no letter.
    """
    word = word.lower().strip(".,;:!?\"'()[]")
    if word.isascii() and word.isalpha():
        return word
    if not any(map(str.isalpha, word)):
        return ""
    word = unicodedata.normalize("NFKD", word.translate(_LOOKALIKES))
    return "".join(filter(str.isalpha, word))


def _codes(words: Sequence[str], length: int) -> np.ndarray:
    """Letters as numbers, between marks for the word's beginning (30) and end (31), a row for each word."""
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length)
    letters = np.where((points >= 97) & (points < 123), points - 97, 26 + points % 4).astype(np.int32)
    return np.pad(letters, ((0, 0), (1, 1)), constant_values=((0, 0), (30, 31)))


def _norms(codes: np.ndarray) -> np.ndarray:
    """Square roots of the kernel of each word with itself.

    Starting from all pairs of equal letters, common subsequences grow by one letter twice; a
    step loses ``DECAY`` for each letter that it skips on either side.
    """
    n = codes.shape[1]
    step = np.subtract.outer(np.arange(n), np.arange(n))
    step = np.where(step > 0, DECAY ** (np.maximum(step, 1) - 1.0), 0).astype(np.float32).T
    same = (codes[:, :, None] == codes[:, None]).astype(np.float32)
    grown = same
    for _ in range(2):
        for _ in range(2):  # once on either side: the array is symmetric, so it turns after each
            grown = (grown.reshape(-1, n) @ step).reshape(same.shape).swapaxes(1, 2)
        grown = grown * same
    return np.sqrt(grown.sum(axis=(1, 2), dtype=np.float64))


@lru_cache(maxsize=None)
def _triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all triples in a word of this length with its marks, and their weights."""
    places = np.array(list(combinations(range(length + 2), 3)), dtype=np.int64).reshape(-1, 3)
    return places, (DECAY ** (places[:, 2] - places[:, 0] - 2)).astype(np.float32)


def _by_length(words: Sequence[str]):
    """Groups of words of one length: their positions, triple features and kernel norms."""
    sizes = np.array([len(x) for x in words])
    for length in np.unique(sizes[sizes >= 3]):
        at = np.flatnonzero(sizes == length)
        places, weights = _triples(int(length))
        for rows in np.array_split(at, len(at) * len(weights) // 2_000_000 + 1):
            codes = _codes([words[i] for i in rows], int(length))
            features = (codes[:, places[:, 0]] * _LETTERS + codes[:, places[:, 1]]) * _LETTERS + codes[:, places[:, 2]]
            yield rows, features, weights, _norms(codes)


def _similarity(words: Sequence[str], tables: np.ndarray) -> np.ndarray:
    """Inner products of the words' unit feature vectors with the columns of ``tables``."""
    out = np.zeros((len(words), tables.shape[1]), dtype=np.float32)
    for rows, features, weights, norms in _by_length(words):
        total = np.zeros((len(rows), tables.shape[1]), dtype=np.float32)
        for i, weight in enumerate(weights):
            total += weight * tables[features[:, i]]
        out[rows] = total / norms[:, None]
    return out


@dataclass
class WordScorer:
    """A trained machine: weights of letter triples and a bias."""

    table: np.ndarray
    bias: float

    def __call__(self, words: Sequence[str]) -> np.ndarray:
        """Decision value per folded word; above 0 on the side of the positive examples."""
        parts, owner = [], []
        for i, word in enumerate(words):
            for start in range(0, max(1, len(word) - PART_LETTERS // 2), PART_LETTERS // 2):
                parts.append(word[start : start + PART_LETTERS])
                owner.append(i)
        out = np.full(len(words), -np.inf)
        values = np.full(len(parts), min(self.bias, -1.0))
        for rows, features, weights, norms in _by_length(parts):
            values[rows] = self.table[features] @ weights / norms + self.bias
        np.maximum.at(out, np.array(owner, dtype=np.int64), values)
        return out


def train(words: Sequence[str], label: np.ndarray, weight: np.ndarray, n_landmarks: int = 256,
          cost: float = 10.0) -> WordScorer:
    """Fit a support vector machine with squared hinge loss to words labelled 1 or -1.

    Three quarters of the landmarks are the positive words of most weight, the rest negative.
    Words of under three letters have no features.
    """
    words = [x[:PART_LETTERS] for x in words]
    sizes = np.array([len(x) for x in words])
    order = np.argsort(-weight, kind="stable")
    order = order[sizes[order] >= 3]
    positive = order[label[order] > 0][: n_landmarks * 3 // 4]
    landmarks = [words[i] for i in [*positive, *order[label[order] < 0][: n_landmarks - len(positive)]]]
    columns = np.zeros((_LETTERS**3, len(landmarks)), dtype=np.float32)
    for rows, features, weights, norms in _by_length(landmarks):
        np.add.at(columns, (features, rows[:, None]), weights / norms[:, None])
    values, vectors = np.linalg.eigh(columns.T @ columns)
    good = values > 1e-4 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])  # the inverse square root of the landmarks' kernel
    x = np.hstack([_similarity(words, columns) @ root, np.ones((len(words), 1))]).astype(np.float64)
    solution = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    loss = lambda v: v @ ridge @ v / 2 + cost / 2 * weight @ np.maximum(0, 1 - label * (x @ v)) ** 2
    for _ in range(50):  # Newton's method with halved steps
        active = label * (x @ solution) < 1
        scaled = x[active] * (cost * weight[active])[:, None]
        step = np.linalg.solve(ridge + scaled.T @ x[active], scaled.T @ label[active]) - solution
        size = next((h for h in (1, 0.5, 0.25, 0.1, 0.02) if loss(solution + h * step) < loss(solution)), 0)
        if size * np.abs(step).max() < 1e-5:
            break
        solution = solution + size * step
    return WordScorer((columns @ (root @ solution[:-1])).astype(np.float32), float(solution[-1]))
