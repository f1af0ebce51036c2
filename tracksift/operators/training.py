"""Logistic and linear models trained over all rows, for the scoring jobs.

The penalised log loss is convex with one minimum, which Newton's method finds in a
few passes.  In a pass every task adds up the gradient and curvature of its own rows;
what it hands on has the size of the model squared, however many rows it read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksift.operators.scoring import LinearModel

PARTS = "place int, values array<double>"


def matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def _sums(rows: DataFrame, model: np.ndarray) -> tuple[float, int, np.ndarray, np.ndarray]:
    """Total log loss, number of rows, gradient and curvature at ``model`` (intercept last)."""
    width = len(model)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def one_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        totals = np.zeros((width + 1, width + 1))  # curvature, then gradient; loss and n in the last column
        for batch in batches:
            x = np.column_stack([matrix(batch.column(0), width - 1), np.ones(batch.num_rows)])
            y, score = batch.column(1).to_numpy(zero_copy_only=False), x @ model
            p = 0.5 * (1 + np.tanh(score / 2))
            totals[:width, :width] += (x * (p * (1 - p))[:, None]).T @ x
            totals[width, :width] += (p - y) @ x
            totals[0, width] += (np.logaddexp(0, score) - y * score).sum()
            totals[1, width] += len(y)
        yield pa.RecordBatch.from_pydict({"place": pa.array(range(width + 1), pa.int32()), "values": list(totals)})

    def added(part: pa.Table) -> pa.Table:
        values = matrix(part.column("values").combine_chunks(), width + 1).sum(axis=0)
        return pa.table({"place": part.column("place").slice(0, 1), "values": [values]})

    parts = rows.mapInArrow(one_task, PARTS).groupBy("place").applyInArrow(added, PARTS)
    totals = np.zeros((width + 1, width + 1))
    for row in parts.collect():
        totals[row.place] = row["values"]
    return totals[0, width], int(totals[1, width]), totals[width, :width], totals[:width, :width]


def train_logistic(rows: DataFrame, features: str, target: str, penalty: float, model_id: int = 1,
                   max_passes: int = 50, tolerance: float = 1e-9) -> LinearModel:
    """The model whose coefficients and intercept minimise the mean log loss (natural
    logarithm) over ``rows`` plus ``penalty`` times the sum of squared coefficients.

    ``features`` are arrays of one width without NULLs, ``target`` is 0 or 1; rows that
    lack either are left out.  Training stops when a step would lower the loss by less
    than ``tolerance``.  If all targets are equal the intercept has no optimum and ends
    where the loss no longer falls."""
    rows = rows.select(F.col(features).cast("array<double>"), F.col(target).cast("double")).dropna()
    first = rows.first()
    if first is None:
        raise ValueError("no rows to train on")
    model = np.zeros(len(first[0]) + 1)
    ridge = 2 * penalty * np.append(np.ones(len(model) - 1), 0)
    step, before, last = np.zeros(len(model)), np.inf, model
    for _ in range(max_passes):
        loss, n, gradient, curvature = _sums(rows, model)
        loss = loss / n + penalty * (model[:-1] @ model[:-1])
        if loss > before + tolerance:  # the step was too long
            step = step / 2
            model = last + step
            continue
        slope = gradient / n + ridge * model
        step = -np.linalg.lstsq(curvature / n + np.diag(ridge), slope, rcond=None)[0]
        if -slope @ step < 2 * tolerance:
            break
        before, last, model = loss, model, model + step
    return LinearModel(model_id, tuple(model[:-1].tolist()), float(model[-1]))


def _moment_sums(rows: DataFrame, width: int) -> dict[int, np.ndarray]:
    """Per fold, the products of every two of a row's features, 1 and target, summed."""
    size = width + 2

    def one_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            target = batch.column(1).to_numpy(zero_copy_only=False)
            z = np.column_stack([matrix(batch.column(0), width), np.ones(batch.num_rows), target])
            folds = batch.column(2).to_numpy(zero_copy_only=False)
            for fold in np.unique(folds).tolist():
                part = z[folds == fold]
                totals[fold] = totals.get(fold, 0) + part.T @ part
        for fold, total in totals.items():
            yield pa.RecordBatch.from_pydict({"place": pa.array([fold], pa.int32()), "values": [total.ravel()]})

    def added(part: pa.Table) -> pa.Table:
        return pa.table({"place": part.column("place").slice(0, 1),
                         "values": [matrix(part.column("values").combine_chunks(), size * size).sum(axis=0)]})

    sums = rows.mapInArrow(one_task, PARTS).groupBy("place").applyInArrow(added, PARTS)
    return {r.place: np.reshape(r["values"], (size, size)) for r in sums.collect()}


def _ridge(sums: np.ndarray, penalty: float) -> np.ndarray:
    """Coefficients and intercept with the least mean squared error plus penalty."""
    n = max(sums[-2, -2], 1)
    weights = np.diag(np.append(np.full(len(sums) - 2, penalty), 0))
    return np.linalg.lstsq(sums[:-1, :-1] / n + weights, sums[:-1, -1] / n, rcond=None)[0]


def train_linear(rows: DataFrame, features: str, target: str, width: int, fold: Column,
                 penalties: list[float]) -> list[tuple[float, LinearModel, float]]:
    """Per penalty: the linear model that minimises the mean squared error over ``rows``
    plus the penalty times the sum of squared coefficients, and its error on unseen
    rows.  That is the mean squared error of each row by the model trained on the other
    folds (``fold`` numbers them).

    Rows without exactly ``width`` finite features and a finite target are left out.
    One pass sums the products of each fold's columns, from which every model and
    every error follows, so the data is read once however many penalties there are."""
    def finite(v: Column) -> Column:
        return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))

    x, y = F.col(features).cast("array<double>"), F.col(target).cast("double")
    valid = rows.filter((F.size(x) == width) & F.forall(x, finite) & finite(y))
    folds = _moment_sums(valid.select(x.alias("x"), y.alias("y"), fold.cast("int").alias("fold")), width)
    if not folds:
        raise ValueError("no rows to train on")
    every = sum(folds.values())
    out = []
    for number, penalty in enumerate(penalties, 1):
        error = 0.0
        for part in folds.values():
            residual = np.append(-_ridge(every - part, penalty), 1)
            error += residual @ part @ residual
        model = _ridge(every, penalty)
        out.append((penalty, LinearModel(number, tuple(model[:-1].tolist()), float(model[-1])), float(error / every[-2, -2])))
    return out


def model_table(like: DataFrame, models: list[tuple[str, LinearModel]]) -> DataFrame:
    """Named models as the table that ``load_models`` reads."""
    rows = [(m.model_id, name, list(m.coef), m.intercept) for name, m in models]
    return like.sparkSession.createDataFrame(rows, "model_id long, model_name string, coef array<double>, intercept double")
