"""Scoring jobs over the ``score_rows`` and ``linear_models`` tables of a folder,
and over binary model bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksift.context import fresh_dir, saved
from tracksift.operators import scoring, training
from tracksift.sources import reports, tables
from tracksift.sources.bundle import read_model_bundle
from tracksift.sources.tracking import read_table

BASE_MODEL = 1


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_rows")


def _model(spark: SparkSession, data_dir: str, model_id: int = BASE_MODEL) -> scoring.LinearModel:
    models = scoring.load_models(read_table(spark, data_dir, "linear_models"), [model_id])
    if not models:
        raise ValueError(f"no linear model {model_id}")
    return models[0]


def linear_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return _rows(spark, data_dir).select("row_id", scoring.linear_score("features", m).alias("prediction"))


def logistic_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return _rows(spark, data_dir).select("row_id", scoring.logistic_score("features", m).alias("probability"))


def multi_model_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    models = scoring.load_models(read_table(spark, data_dir, "linear_models"))
    return scoring.score_all(_rows(spark, data_dir), models)


def score_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: counted rows, sum of targets, sum of predictions, sum of squared errors."""
    models = scoring.load_models(read_table(spark, data_dir, "linear_models"))
    scored = scoring.score_all(_rows(spark, data_dir), models, keep=["target"])
    return scoring.score_report(scored, y="target", group=["model_id"]).select(
        "model_id", "n", "sum_y", "sum_pred", "sse")


def bundle_error_report(spark: SparkSession, bundle_path: str, report_dir: str | None = None) -> DataFrame:
    """Score every stored row of the bundle(s) with the bundled model and report
    n, sum of targets, sum of predictions and the sum of squared errors, written as
    one text file and returned as read back from it.  NaN features propagate into
    the sums, as stored."""
    rows = read_model_bundle(spark, bundle_path)
    pred = scoring.folded_score("features", "coef", "intercept")
    scored = rows.select(F.col("y").cast("double").alias("y"), pred.alias("p"))
    err = F.col("y") - F.col("p")
    report = scored.agg(F.count("*").alias("n"), F.sum("y").alias("sum_y"), F.sum("p").alias("sum_pred"),
                        F.sum(err * err).alias("sse"))
    path = reports.refresh_report(report, report_dir or fresh_dir(spark, "scoring-report"), header=True)
    return reports.read_report(spark, path, report.schema, header=True)


def train_linear_model_job(spark: SparkSession, data_dir: str, model_dir: str | None = None, width: int = 26,
                           penalties: tuple[float, ...] = (0.001, 0.01, 0.1, 1.0)) -> DataFrame:
    """Models of ``score_rows`` by penalty, one row per intercept (position 0) and
    coefficient.  The one with the least error on unseen rows is ``chosen`` and saved
    under ``model_dir`` as a table that the scoring jobs read."""
    fold = F.pmod(F.col("row_id"), F.lit(5))
    models = training.train_linear(_rows(spark, data_dir), "features", "target", width, fold, sorted(penalties))
    best = min(models, key=lambda m: m[2])
    table = training.model_table(_rows(spark, data_dir), [(f"penalty {best[0]}", best[1])])
    tables.write_new_version(table, model_dir or fresh_dir(spark, "model"))
    values = [(penalty, position, value, error, model is best[1]) for penalty, model, error in models
              for position, value in enumerate([model.intercept, *model.coef])]
    return spark.createDataFrame(values, "penalty double, position int, value double, cv_error double, chosen boolean")


def one_vs_rest_probability(spark: SparkSession, train: DataFrame, rows: DataFrame, key: str, label: int, penalty: float,
                            model_dir: str | None = None) -> DataFrame:
    """Probability that each of ``rows`` (key, features) bears ``label``, by a logistic
    model trained on ``train`` (features, label).  The model is saved as a table under
    ``model_dir`` and scored as read back from it."""
    target = F.when(F.col("label") == label, 1.0).otherwise(0.0)
    examples = saved(train.select("features", target.alias("target")), "examples")
    model = training.train_logistic(examples, "features", "target", penalty)
    path = model_dir or fresh_dir(spark, "model")
    tables.write_new_version(training.model_table(train, [(f"{label} or not", model)]), path)
    stored = scoring.load_models(tables.read_latest(spark, path))[0]
    return rows.select(key, scoring.logistic_score("features", stored).alias("probability"))
