"""Quality classifier for graded ratings: cumulative-link ordinal regression.

All grades share one set of weights over hashed words; ordered thresholds on the
linear score separate neighbouring grades.  A text's score gives its expected grade
and the probability of at least a wanted grade.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from tracksift.llm.columns import text_column
from tracksift.llm.hashed_text import BITS, IDS, Adam, TrainingSet, features, scorer
from tracksift.llm.samples import spread_sample, with_texts

FOUND = StructType([
    StructField("expected_grade", DoubleType()),
    StructField("tail_probability", DoubleType()),
    StructField("selected", BooleanType()),
])


def at_least(score: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Column k: the probability of a grade above k."""
    return 1 / (1 + np.exp(np.clip(cuts[None, :] - score[:, None], -30, 30)))


def fit(rows: list, grades: np.ndarray, n_grades: int, *, rounds: int = 12, batch: int = 512, rate: float = 0.02,
        decay: float = 0.002, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the likelihood of the grades."""
    # The first threshold and the logarithms of the gaps between the others are free.
    shares = np.array([(grades > k).mean() if len(grades) else 0.5 for k in range(n_grades - 1)]).clip(0.01, 0.99)
    start = np.maximum.accumulate(np.log(1 / shares - 1) + 0.1 * np.arange(n_grades - 1))
    free = Adam(n_grades - 1, rate)
    free.value[:] = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 0.05))])
    weights, data, rnd = Adam(1 << BITS, rate, decay), TrainingSet(rows), np.random.default_rng(seed)

    def cuts() -> np.ndarray:
        return np.cumsum(np.concatenate([free.value[:1], np.exp(free.value[1:])]))

    for _ in range(rounds):
        order = rnd.permutation(len(rows))
        for at in range(0, len(order), batch):
            some = order[at:at + batch]
            b, y = data.batch(some), grades[some]
            above = at_least(b.score(weights.value), cuts())
            padded = np.hstack([np.ones((len(y), 1)), above, np.zeros((len(y), 1))])
            own = np.arange(len(y))
            likely = np.maximum(padded[own, y] - padded[own, y + 1], 1e-9)
            slope = padded * (1 - padded)
            by_score = (slope[own, y + 1] - slope[own, y]) / likely / len(y)
            by_cut = np.zeros((len(y), n_grades + 1))
            by_cut[own, y] += slope[own, y] / likely / len(y)
            by_cut[own, y + 1] -= slope[own, y + 1] / likely / len(y)
            inner = by_cut[:, 1:-1].sum(axis=0)[::-1].cumsum()[::-1]  # a gap moves all later thresholds
            weights.step(b.gradient(by_score))
            free.step(np.concatenate([inner[:1], inner[1:] * np.exp(free.value[1:])]))
    return weights.value, cuts()


def graded_quality(docs: DataFrame, ratings: DataFrame, *, wanted: int, least_tail: float = 0.5,
                   most_rated: int = 12_000) -> Column:
    """Struct column for ``docs.text`` learned from ``ratings`` (doc_id, grade from 0).

    ``expected_grade`` is the mean of the predicted grades, ``tail_probability`` that
    of grade ``wanted`` or better, and ``selected`` whether it reaches ``least_tail``.
    At most ``most_rated`` ratings are used; NULL grades are left out, and NULL texts
    count as empty.
    """
    rated = ratings.where("grade IS NOT NULL").select("doc_id", F.col("grade").cast("int").alias("grade"))
    rows = with_texts(docs, spread_sample(rated.distinct(), most_rated), features, IDS)
    ids, grades = [], []
    for row in rows.select("grade", "ids").toLocalIterator():
        ids.append(np.array(row.ids, np.int32))
        grades.append(row.grade)
    weights, cuts = fit(ids, np.array(grades, int), max([wanted, *grades]) + 1)
    model = docs.sparkSession.sparkContext.broadcast((weights.astype(np.float32), cuts))

    def start():
        weights, cuts = model.value
        score = scorer(weights)

        def one(text: str | None) -> tuple[float, float, bool]:
            above = at_least(np.array([score(text)]), cuts)[0]
            tail = float(above[wanted - 1])
            return float(above.sum()), tail, tail >= least_tail
        return one

    return text_column(F.col("text"), FOUND, start)
