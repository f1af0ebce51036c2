"""Bulk scoring with linear and logistic models.

A model is a coefficient vector and an intercept.  Models are small, so they are
read once on the driver and put into the projection as array constants; a
prediction is a fold over the products of features and coefficients, with no Python
in the row path.  Products and sums are in double precision, added left to right
(j = 0, 1, ...), then the intercept.
A row is valid for a model when its feature array is not NULL and has exactly the
model's width; invalid rows score NULL rather than failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    model_id: int
    coef: tuple[float, ...]
    intercept: float

    @property
    def width(self) -> int:
        return len(self.coef)


def load_models(models: DataFrame, model_ids: list[int] | None = None) -> list[LinearModel]:
    """Collect linear models (model_id, coef, intercept) to the driver, ordered by id."""
    if model_ids is not None:
        models = models.filter(F.col("model_id").isin(list(model_ids)))
    rows = models.select("model_id", "coef", "intercept").orderBy("model_id").collect()
    return [LinearModel(int(r[0]), tuple(float(c) for c in r[1]), float(r[2])) for r in rows]


def linear_score(features: Column | str, model: LinearModel) -> Column:
    """intercept + sum_j features[j] * coef[j] in double; NULL for invalid rows."""
    coef = F.lit(list(model.coef)) if model.coef else F.array().cast("array<double>")
    return folded_score(features, coef, F.lit(float(model.intercept)))


def folded_score(features: Column | str, coef: Column | str, intercept: Column | str) -> Column:
    """The same score with the model taken from columns: a left fold over
    ``zip_with(features, coef)``; NULL when the widths differ."""
    f = F.col(features) if isinstance(features, str) else features
    c = F.col(coef) if isinstance(coef, str) else coef
    b = F.col(intercept) if isinstance(intercept, str) else intercept
    products = F.zip_with(f, c, lambda x, w: x.cast("double") * w.cast("double"))
    total = F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)
    valid = f.isNotNull() & c.isNotNull() & (F.size(f) == F.size(c))
    return F.when(valid, total + b.cast("double"))


def sigmoid(score: Column) -> Column:
    """1 / (1 + exp(-score)); exp overflows to infinity, giving 0, never an error."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-score))


def logistic_score(features: Column | str, model: LinearModel) -> Column:
    return sigmoid(linear_score(features, model))


def score_all(df: DataFrame, models: list[LinearModel], key: str = "row_id",
              features: str = "features", keep: list[str] | None = None) -> DataFrame:
    """One row per (input row, model) with ``prediction``, in one scan: every row is
    scored by all models side by side and then unpivoted."""
    keep = keep or []
    if not models:
        raise ValueError("no models to score")
    preds = [F.struct(F.lit(m.model_id).cast("long").alias("model_id"), linear_score(features, m).alias("prediction"))
             for m in models]
    return df.select(key, *keep, F.explode(F.array(*preds)).alias("p")).select(key, *keep, "p.model_id", "p.prediction")


def score_report(scored: DataFrame, y: str = "y", group: list[str] | None = None) -> DataFrame:
    """Counted rows (prediction defined and not NaN, target not NULL): n, sum of
    targets, sum of predictions and the sum (not mean) of squared errors."""
    group = group or []
    ok = scored.filter(F.col("prediction").isNotNull() & ~F.isnan("prediction") & F.col(y).isNotNull())
    err = F.col(y).cast("double") - F.col("prediction")
    aggs = [F.count("*").alias("n"), F.sum(F.col(y).cast("double")).alias("sum_y"),
            F.sum("prediction").alias("sum_pred"), F.sum(err * err).alias("sse")]
    return ok.groupBy(*group).agg(*aggs) if group else ok.agg(*aggs)
