"""Trained models against the conditions that only the optimum meets."""

import numpy as np
import pytest
from support import odd_dir, sf_dir

from tracksift.operators.scoring import load_models
from tracksift.operators.training import model_table, train_logistic
from tracksift.plans import scoring, trajectory
from tracksift.sources import tables


@pytest.mark.parametrize("scale, penalty", [(1.0, 0.005), (30.0, 0.0001), (0.01, 0.5)])
def test_no_direction_lowers_the_loss(spark, scale, penalty):
    rnd = np.random.default_rng(2)
    x = rnd.normal(size=(900, 6)) * scale
    x[:, 5] = x[:, 4]  # two equal features share their weight
    y = (x @ [1, -2, 0, 0.5, 1, 1] / scale + rnd.normal(size=900) > 1).astype(float)
    rows = [(v.tolist(), float(t)) for v, t in zip(x, y)] + [(None, 1.0), ([0.0] * 6, None)]
    model = train_logistic(spark.createDataFrame(rows, "x array<double>, t double").repartition(7), "x", "t", penalty)
    w = np.array(model.coef)
    p = 1 / (1 + np.exp(-(x @ w + model.intercept)))
    assert np.abs(x.T @ (p - y) / len(y) + 2 * penalty * w).max() < 1e-4 * scale
    assert abs((p - y).mean()) < 1e-4 and w[4] == pytest.approx(w[5], rel=1e-6)


def test_equal_targets_and_saved_models(spark):
    rows = spark.createDataFrame([([float(i)], 1) for i in range(20)], "x array<double>, t int")
    model = train_logistic(rows, "x", "t", 0.1)
    assert model.intercept > 10 and abs(model.coef[0]) < 1e-3
    assert load_models(model_table(rows, [("always", model)])) == [model]
    with pytest.raises(ValueError):
        train_logistic(rows.limit(0), "x", "t", 0.1)


def by_least_squares(x, y, penalty):
    """Ridge regression as plain least squares over rows that stand for the penalty."""
    n, width = x.shape
    rows = np.vstack([np.column_stack([x, np.ones(n)]), np.column_stack([np.sqrt(n * penalty) * np.eye(width), np.zeros(width)])])
    return np.linalg.lstsq(rows, np.append(y, np.zeros(width)), rcond=None)[0]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_linear_models_by_penalty(spark, scratch, where):
    d = odd_dir() if where == "odd" else sf_dir("0.01")
    rows = [r for r in spark.read.parquet(f"{d}/score_rows.parquet").collect() if r.features is not None and r.target is not None
            and len(r.features) == 26 and None not in r.features and np.isfinite([*r.features, r.target]).all()]
    x, y = np.array([r.features for r in rows], float), np.array([r.target for r in rows], float)
    fold = np.array([r.row_id % 5 for r in rows])
    found = {}
    for r in scoring.train_linear_model_job(spark, d, scratch).collect():
        found.setdefault((r.penalty, r.cv_error, r.chosen), {})[r.position] = r.value
    errors = {}
    for (penalty, error, _), values in found.items():
        w = by_least_squares(x, y, penalty)
        assert [values[i] for i in range(27)] == pytest.approx([w[-1], *w[:-1]], rel=1e-6, abs=1e-9)
        unseen = []
        for k in range(5):
            w = by_least_squares(x[fold != k], y[fold != k], penalty)
            unseen += ((y - x @ w[:-1] - w[-1])[fold == k] ** 2).tolist()
        errors[penalty] = np.mean(unseen)
        assert error == pytest.approx(errors[penalty], rel=1e-6)
    best = min(errors, key=errors.get)
    assert [p for p, _, chosen in found if chosen] == [best] and sorted(found)[0][0] == 0.001 and len(found) == 4
    saved = load_models(tables.read_latest(spark, scratch))[0]
    assert saved.intercept == next(v[0] for (p, _, _), v in found.items() if p == best)


@pytest.mark.parametrize("where", ["sf0.1", "odd"])
def test_expected_shots_add_up_to_those_made(spark, where):
    d = odd_dir() if where == "odd" else sf_dir("0.1")
    rows = trajectory.shots_above_expected_job(spark, d).collect()
    shots = trajectory.shot_defenders_job(spark, d).collect()
    assert {r.player_id: (r.shots, r.made) for r in rows} == {
        p: (sum(s.shooter_id == p for s in shots), sum(s.shooter_id == p and s.made for s in shots)) for p in {s.shooter_id for s in shots}}
    assert sum(r.expected for r in rows) == pytest.approx(sum(r.made for r in rows), rel=1e-4)
    assert all(0 <= r.expected <= r.shots and r.above == r.made - r.expected for r in rows)
