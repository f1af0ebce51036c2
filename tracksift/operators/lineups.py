"""How five-player lineups do while they are on the floor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksift.context import saved
from tracksift.operators.shots import BALL_ID, MADE, MISSED

SIZE = 5


def lineup_report(moments: DataFrame, releases: DataFrame, fps: float = 25.0) -> DataFrame:
    """Per team and lineup: seconds on the floor, and the shots of ``releases`` (see
    ``release_points``) made and missed by it and against it in its frames.

    A frame counts once, however many plays it was delivered under; a team with more
    or fewer than five players in it has no lineup there.  Lineups and shots meet by
    frame, so only the frames with a shot carry more than a list of ids."""
    players = moments.filter(F.col("player_id") != BALL_ID)
    shots = saved(releases, "releases").select("game_id", "event_id", F.col("release_ts").alias("frame_ts"),
                                               F.col("shooter_id").alias("player_id"), "msg_type")
    taken = players.join(shots, ["game_id", "event_id", "frame_ts", "player_id"]).groupBy("game_id", "frame_ts", "event_id").agg(
        F.max("team_id").alias("team_id"), F.max("msg_type").alias("msg_type"))
    taken = saved(taken.groupBy("game_id", "frame_ts").agg(F.collect_list(F.struct("team_id", "msg_type")).alias("shots")), "shots")

    on_floor = players.groupBy("game_id", "frame_ts", "team_id").agg(F.array_sort(F.collect_set("player_id")).alias("ids"))
    on_floor = on_floor.filter(F.size("ids") == SIZE).join(taken, ["game_id", "frame_ts"], "left")

    def count(own: bool, outcome: int, name: str):
        found = F.filter("shots", lambda s: ((s["team_id"] == F.col("team_id")) == own) & (s["msg_type"] == outcome))
        return F.sum(F.when(F.col("shots").isNull(), 0).otherwise(F.size(found))).alias(name)

    return on_floor.groupBy("team_id", F.array_join(F.col("ids").cast("array<string>"), "-").alias("lineup")).agg(
        (F.count("*") / F.lit(fps)).alias("seconds"), count(True, MADE, "made"), count(True, MISSED, "missed"),
        count(False, MADE, "allowed_made"), count(False, MISSED, "allowed_missed"))
