"""One line per player from plain text deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksift.functions import court
from tracksift.operators import kinematics as K
from tracksift.operators import shots as S
from tracksift.sources import reports
from tracksift.sources.tracking import read_minutes_played, read_moments_in_order, read_play_events

# Column names of delivered play-by-play files.
EVENT_NAMES = {"event_num": "eventnum", "msg_type": "eventmsgtype"}


def player_report(moments: DataFrame, events: DataFrame, minutes: DataFrame) -> DataFrame:
    """Every tracked player's distance per quarter, peak speed, peak acceleration and
    shots made and missed (counted by play, tracked or not).  Figures that a player
    lacks are NULL, shots 0.  The tracking frames are scanned and shuffled once."""
    lines = minutes.select("game_id", "player_id", "sec").dropDuplicates(["game_id", "player_id"])
    games = K.player_game_kinematics(moments).join(lines, ["game_id", "player_id"], "left").withColumn(
        "per_quarter", court.per_period("metres", "sec"))
    players = games.groupBy("player_id").agg(
        F.avg("per_quarter").cast("int").alias("avg_distance_per_quarter"),
        F.max("max_speed").alias("highest_speed"), F.max("max_acc").alias("highest_acc"))
    shots = S.shot_attempts(events).groupBy(F.col("shooter_id").alias("player_id")).agg(
        F.count_if(F.col("msg_type") == S.MADE).alias("shots_made"), F.count_if(F.col("msg_type") == S.MISSED).alias("shots_missed"))
    return players.join(shots, "player_id", "left").fillna(0, ["shots_made", "shots_missed"])


def player_report_from_files(spark: SparkSession, moments: str, events: str, minutes: str, report_dir: str) -> DataFrame:
    """The player report of CSV files with headers, written as the current report under
    ``report_dir`` and returned as read back.  The order of rows in the moments files,
    taken by name, stands in for time; each folder's files must agree on their header."""
    report = player_report(
        read_moments_in_order(spark, moments), read_play_events(spark, events, "csv", EVENT_NAMES),
        read_minutes_played(spark, minutes, "csv"))
    path = reports.refresh_report(report.orderBy("player_id"), report_dir, header=True)
    return reports.read_report(spark, path, report.schema, header=True)
