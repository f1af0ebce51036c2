"""Linear scores over hashed words, shared by the classifiers that train on text.

A document's features are its distinct words (split at white space, A-Z lowered),
each with its first five and last three characters, plus how often its words
repeat.  A linear score is therefore a sum over distinct words, which a task
computes with one cached weight per word.
"""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

import numpy as np
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

BITS = 18
MASK = (1 << BITS) - 1
IDS = StructType([StructField("ids", ArrayType(IntegerType()))])


def word_features(word: bytes) -> tuple[int, int, int]:
    return crc32(word) & MASK, crc32(word[:5], 1) & MASK, crc32(word[-3:], 2) & MASK


def document(text: str | None) -> tuple[set[bytes], int]:
    """Distinct words, and the feature of their repetition."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    distinct = set(words)
    return distinct, crc32(b"%d" % int(2 * np.log2(max(len(words), 1) / max(len(distinct), 1))), 3) & MASK


def features(text: str | None) -> tuple[list[int]]:
    words, repetition = document(text)
    return ([repetition, *(i for w in words for i in word_features(w))],)


class TrainingSet:
    """Documents as rows of feature ids, for numpy."""

    def __init__(self, ids: list[np.ndarray]):
        self.rows = [np.asarray(i, np.int64) for i in ids]

    def batch(self, rows: np.ndarray) -> Batch:
        return Batch([self.rows[i] for i in rows])


class Batch:
    def __init__(self, rows: list[np.ndarray]):
        sizes = np.array([len(r) for r in rows])
        self.ids = np.concatenate(rows)
        self.starts = np.cumsum(sizes) - sizes
        self.scale = 1 / np.sqrt(sizes)
        self.sizes = sizes

    def score(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.ids], self.starts) * self.scale

    def gradient(self, by_row: np.ndarray) -> np.ndarray:
        return np.bincount(self.ids, np.repeat(by_row * self.scale, self.sizes), 1 << BITS)


class Adam:
    """Adam steps with weight decay for one parameter vector."""

    def __init__(self, size: int, rate: float, decay: float = 0.0):
        self.value = np.zeros(size)
        self.mean, self.square = np.zeros(size), np.zeros(size)
        self.rate, self.decay, self.steps = rate, decay, 0

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.001 * (gradient**2 - self.square)
        mean, square = self.mean / (1 - 0.9**self.steps), self.square / (1 - 0.999**self.steps)
        self.value -= self.rate * (mean / (np.sqrt(square) + 1e-8) + self.decay * self.value)


def scorer(weights: np.ndarray, limit: int = 400_000) -> Callable[[str | None], float]:
    """Function from a text to its linear score; keeps the sums of ``limit`` words."""
    known: dict[bytes, float] = {}

    def weight(word: bytes) -> float:
        value = known.get(word)
        if value is None:
            if len(known) >= limit:
                known.clear()
            a, b, c = word_features(word)
            known[word] = value = float(weights[a] + weights[b] + weights[c])
        return value

    def score(text: str | None) -> float:
        words, repetition = document(text)
        return (sum(map(weight, words)) + float(weights[repetition])) / (3 * len(words) + 1) ** 0.5
    return score
