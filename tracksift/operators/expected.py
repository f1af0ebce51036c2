"""Shooters compared with what their shots were worth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksift.context import saved
from tracksift.functions import court
from tracksift.operators.scoring import logistic_score
from tracksift.operators.shots import shot_defenders
from tracksift.operators.training import train_logistic


def shots_above_expected(moments: DataFrame, releases: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Per shooter: shots, shots made, how many of them a logistic model expects, and
    the difference.  The model knows each shot's distance to the nearer hoop and to
    the nearest defender, and is trained on all shots.  If all shots have one outcome,
    so has every expectation."""
    releases = saved(releases, "releases")
    hoop = F.least(*[court.landmark_distance("x_loc", "y_loc", h) for h in court.HOOPS]) / 10
    guard = F.coalesce(1 / (1 + F.col("defender_distance")), F.lit(0.0))
    shots = saved(shot_defenders(moments, releases).join(releases.drop("shooter_id"), ["game_id", "event_id"]).select(
        F.col("shooter_id").alias("player_id"), F.col("made").cast("long").alias("made"), F.array(hoop, guard).alias("features")), "shots")
    lowest, highest = shots.agg(F.min("made"), F.max("made")).first()
    if lowest == highest:
        chance = F.col("made").cast("double")
    else:
        chance = logistic_score("features", train_logistic(shots, "features", "made", penalty))
    totals = shots.withColumn("chance", chance).groupBy("player_id").agg(
        F.count("*").alias("shots"), F.sum("made").alias("made"), F.sum("chance").alias("expected"))
    return totals.withColumn("above", F.col("made") - F.col("expected"))
