"""Toxicity classifier learned from confirmed toxic examples and unlabelled text.

A document's features are the words that occur in it (A-Z lowered), their stems (first
four characters) and, for words outside ASCII and text without spaces, all runs of
three characters.  Non-negative positive-unlabelled learning weighs the features that
are much more frequent in toxic examples than elsewhere: unlabelled documents count as
clean, corrected by the share of toxic ones among them (the class prior).  Where
the corrected risk of the clean class turns negative, the model has begun to learn
the unlabelled examples by heart, and the step is taken back.
"""

from __future__ import annotations

from collections.abc import Callable
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from tracksift.llm.columns import text_column
from tracksift.llm.samples import spread_sample, with_texts

FOUND = StructType([StructField("score", DoubleType())])
#: The features of a text as 64-bit numbers.
FEATURES = StructType([StructField("features", BinaryType())])
#: A longer word is taken for text without spaces.
LONGEST_WORD = 16


def words_of(text: str | None) -> set[bytes]:
    """The distinct words of a text, as UTF-8."""
    return set((text or "").encode("utf-8", "replace").lower().split())


def word_features(word: bytes) -> set[int]:
    """A word without the marks around it, its stem and perhaps its runs of characters,
    each as a number."""
    word = word.strip(b".,;:!?\"'()[]{}<>*_-") or word
    text = word.decode("utf-8", "replace")
    found = {crc32(word), 1 << 32 | crc32(text[:4].encode("utf-8"))}
    if len(text) > LONGEST_WORD or not word.isascii():
        found |= {2 << 32 | crc32(text[i:i + 3].encode("utf-8")) for i in range(len(text) - 2)}
    return found


def features(text: str | None) -> set[int]:
    return set().union(*map(word_features, words_of(text)))


def scorer(weights: dict[int, float], bias: float, limit: int = 400_000) -> Callable[[str | None], float]:
    """Function from a text to its score; keeps the weighed features of ``limit`` words."""
    known: dict[bytes, frozenset[int]] = {}
    none: frozenset[int] = frozenset()

    def weighed(word: bytes) -> frozenset[int]:
        found = known.get(word)
        if found is None:
            if len(known) >= limit:
                known.clear()
            known[word] = found = frozenset(word_features(word) & weights.keys()) or none
        return found

    def score(text: str | None) -> float:
        found = set().union(*map(weighed, words_of(text)))
        return float(sigmoid(np.float64(bias + sum(weights[f] for f in sorted(found)))))
    return score


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_features(toxic: list, unlabelled: list, least_lift: float = 2.0, least_sigma: float = 4.0) -> np.ndarray:
    """Features in at least ``least_lift`` times as many toxic examples as their share of
    unlabelled text makes likely, and ``least_sigma`` standard deviations more."""
    if not toxic or not unlabelled:
        return np.zeros(0, np.int64)
    found, n = np.unique(np.concatenate(toxic), return_counts=True)
    every = np.concatenate(unlabelled)
    every.sort()
    elsewhere = np.searchsorted(every, found, "right") - np.searchsorted(every, found, "left")
    likely = len(toxic) * (elsewhere + 0.5) / len(unlabelled)
    return found[(n >= least_lift * likely) & (n - likely >= least_sigma * np.sqrt(likely)) & (n > 2)]


class Presence:
    """Which known features each document has; all have one more, for the bias."""

    def __init__(self, rows: list, known: np.ndarray):
        places = [np.append(np.flatnonzero(np.isin(known, r)), len(known)) for r in rows]
        self.places, self.sizes = np.concatenate(places), np.array([len(p) for p in places])
        self.starts, self.width = np.cumsum(self.sizes) - self.sizes, len(known) + 1

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.places], self.starts)

    def mean(self, by_row: np.ndarray) -> np.ndarray:
        """Per feature, the values of the documents that have it over the number of all."""
        return np.bincount(self.places, np.repeat(by_row, self.sizes), self.width) / len(self.sizes)


def fit(toxic: list, unlabelled: list, prior: float, *, rounds: int = 1500, rate: float = 0.03,
        decay: float = 5e-4) -> tuple[dict[int, float], float]:
    """Weights by feature and a bias that minimise the non-negative risk with the
    logistic loss.  Without telling features every score is the prior."""
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    known = telling_features(toxic, unlabelled)
    w = np.zeros(len(known) + 1)
    w[-1] = np.log(prior / (1 - prior))
    if not len(known):
        return {}, float(w[-1])
    p, u = Presence(toxic, known), Presence(unlabelled, known)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, rounds + 1):
        sp, su = sigmoid(p.scores(w)), sigmoid(u.scores(w))
        toxic_part = -prior * p.mean(1 - sp)
        clean_part = u.mean(su) - prior * p.mean(sp)
        clean_risk = -np.log(1 - su + 1e-12).mean() + prior * np.log(1 - sp + 1e-12).mean()
        gradient = (toxic_part + clean_part if clean_risk >= 0 else -clean_part) + decay * np.append(w[:-1], 0)
        mean += 0.1 * (gradient - mean)  # Adam
        square += 0.001 * (gradient**2 - square)
        w -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return dict(zip(known.tolist(), w[:-1].tolist())), float(w[-1])


def toxicity(docs: DataFrame, labels: DataFrame, usable: Column, *, most_toxic: int = 4000,
             most_unlabelled: int = 12_000) -> Column:
    """Score column for ``docs.text``: 0 to 1, higher where toxic text is likelier.

    Only rows whose ``doc_id`` satisfies ``usable`` are learned from: at most
    ``most_toxic`` documents labelled toxic, and at most ``most_unlabelled`` of all
    documents, whatever their label.  The class prior is the share of toxic rows
    among all usable labels.  NULL and empty texts get the
    score of no words; repeated rows get the same score, and an empty table none.
    """
    known = labels.where(usable & F.col("toxic").isNotNull())
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = spread_sample(known.where("toxic = 1").select("doc_id").distinct(), most_toxic)
    any_doc = spread_sample(docs.where(usable).select("doc_id").distinct(), most_unlabelled)
    chosen = toxic.withColumn("toxic", F.lit(True)).unionByName(any_doc.withColumn("toxic", F.lit(False)))
    found = with_texts(docs, chosen, lambda text: (np.fromiter(features(text), np.int64).tobytes(),), FEATURES)
    rows = found.select("toxic", "features").collect()
    of_toxic, of_any = ([np.frombuffer(r.features, np.int64) for r in rows if r.toxic == t] for t in (True, False))
    weights, bias = fit(of_toxic, of_any, prior)
    model = docs.sparkSession.sparkContext.broadcast((weights, bias))

    def start():
        score = scorer(*model.value)
        return lambda text: (score(text),)

    return text_column(F.col("text"), FOUND, start)["score"]
