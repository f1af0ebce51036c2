"""What the distance and shot reports leave out, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksift.context import saved
from tracksift.operators import shots as S


def distance_gaps(moments: DataFrame, minutes: DataFrame) -> DataFrame:
    """Tracked player-games without a box-score line or without playing time."""
    games = moments.filter(F.col("player_id") != S.BALL_ID).select("game_id", "player_id").distinct()
    lines = minutes.select("game_id", "player_id", "sec", F.lit(True).alias("known")).dropDuplicates(["game_id", "player_id"])
    reason = F.when(F.col("known").isNull(), "no playing time").when(F.col("sec") == 0, "zero seconds")
    return games.join(lines, ["game_id", "player_id"], "left").select(
        F.lit("distance").alias("report"), "game_id", F.col("player_id").alias("item_id"), reason.alias("reason"))


def shot_gaps(moments: DataFrame, events: DataFrame) -> DataFrame:
    """Attempts that miss one of the steps to the shot chart, with the first that is
    missing: a shooter, tracking of the ball, its arrival at a rim, a release."""
    plays = events.filter(F.col("msg_type").isin(S.MADE, S.MISSED)).dropDuplicates(["game_id", "event_id"])
    balls = S.ball_rows(moments).groupBy(*S.PLAY_KEYS).agg(F.max(S.rim_condition()).alias("arrives"))
    releases = saved(S.release_points(moments, S.shot_attempts(events)), "releases")
    releases = releases.select(*S.PLAY_KEYS, F.lit(True).alias("released"))
    reason = (F.when(F.col("player_id").isNull(), "no shooter").when(F.col("arrives").isNull(), "no frames")
              .when(~F.col("arrives"), "no rim arrival").when(F.col("released").isNull(), "no release"))
    return plays.join(balls, list(S.PLAY_KEYS), "left").join(releases, list(S.PLAY_KEYS), "left").select(
        F.lit("shots").alias("report"), "game_id", F.col("event_id").alias("item_id"), reason.alias("reason"))


def report_gaps(moments: DataFrame, events: DataFrame, minutes: DataFrame) -> DataFrame:
    """One row (report, game_id, item_id, reason) per player-game that the distance
    report leaves out and per attempt that the shot chart leaves out."""
    return distance_gaps(moments, minutes).union(shot_gaps(moments, events)).filter(F.col("reason").isNotNull())
