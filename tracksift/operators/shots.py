"""Shot locations from tracking frames and play-by-play.

For each made or missed attempt the job pairs, frame by frame, the ball with the
shooter, finds the first frame where the ball reaches rim height near a hoop and
the last frame at or before it where the shooter holds the ball (the release),
and bins the ball's release position on one half court.

Partitioning: no step needs a whole play in one task.  The rim arrivals come from
the few high ball frames alone; there is at most one per attempt, and they are
written, so Spark knows their size and sends them to the frames where it can.
Only frames up to the arrival are paired, by an aggregate per frame that is
combined before its exchange.  Where the attempts are too many to broadcast, the
joins shuffle by play, and adaptive execution splits plays with very many frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksift.context import saved
from tracksift.functions import court

BALL_ID = -1
PLAY_KEYS = ("game_id", "event_id")
MADE, MISSED = 1, 2


def shot_attempts(events: DataFrame, player_ids: list[int] | None = None) -> DataFrame:
    """Distinct made (1) or missed (2) attempts with a shooter, from typed
    play-by-play (game_id, event_id, msg_type, player_id)."""
    att = events.filter(F.col("msg_type").isin(MADE, MISSED) & F.col("player_id").isNotNull())
    if player_ids is not None:
        att = att.filter(F.col("player_id").isin(list(player_ids)))
    att = att.select("game_id", "event_id", "msg_type", F.col("player_id").alias("shooter_id"))
    return att.dropDuplicates(["game_id", "event_id"])


def player_and_ball(moments: DataFrame, player_ids: list[int]) -> DataFrame:
    """Ball rows plus the rows of ``player_ids``, with the shot job's columns."""
    keep = F.col("player_id") == F.lit(BALL_ID)
    if player_ids:
        keep = keep | F.col("player_id").isin(list(player_ids))
    return moments.filter(keep).select(
        "player_id", "game_id", "event_id", "x_loc", "y_loc", "radius", "game_clock", "shot_clock", "frame_ts")


def attempt_frames(moments: DataFrame, attempts: DataFrame) -> DataFrame:
    """Frames of each attempt's play with all columns of the attempt, keeping only
    the ball and that shooter."""
    frames = moments.select("game_id", "event_id", "player_id", "frame_ts", "x_loc", "y_loc",
                            "radius", "game_clock", "shot_clock")
    return frames.join(attempts, list(PLAY_KEYS)).filter(
        (F.col("player_id") == F.lit(BALL_ID)) | (F.col("player_id") == F.col("shooter_id")))


def event_moments(moments: DataFrame, attempts: DataFrame) -> DataFrame:
    """Frames of each attempt's play, keeping only the ball and that shooter."""
    return attempt_frames(moments, attempts).select(
        "game_id", "event_id", "msg_type", "shooter_id", "player_id", "frame_ts",
        "x_loc", "y_loc", "radius", "game_clock", "shot_clock")


def frame_pairs(frames: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per attempt frame that has a ball row: the ball's position and
    height, the shooter's position and their planar distance (NULL without a
    shooter row).  Pairing is by frame_ts, never by clock; repeated rows collapse.
    ``carry`` names further columns that are the same on all frames of a play."""
    is_ball = F.col("player_id") == F.lit(BALL_ID)
    per_frame = frames.groupBy("game_id", "event_id", "frame_ts").agg(
        *[F.max(c).alias(c) for c in ("msg_type", "shooter_id", *carry)],
        F.max(is_ball).alias("has_ball"),
        F.max(F.when(is_ball, F.col("x_loc"))).alias("x_loc"),
        F.max(F.when(is_ball, F.col("y_loc"))).alias("y_loc"),
        F.max(F.when(is_ball, F.col("radius"))).alias("radius"),
        F.max(F.when(~is_ball, F.col("x_loc"))).alias("sx"),
        F.max(F.when(~is_ball, F.col("y_loc"))).alias("sy"),
    )
    return (per_frame.filter(F.col("has_ball"))
            .withColumn("pair_distance", court.planar_distance("x_loc", "y_loc", "sx", "sy"))
            .drop("has_ball"))


def ball_player_distance(pairs: DataFrame) -> DataFrame:
    return pairs.select("game_id", "event_id", "frame_ts", "x_loc", "y_loc", "radius", "pair_distance")


def rim_condition(min_height: float = 10.0, radius: float = 2.0):
    return (F.col("radius") >= F.lit(min_height)) & court.near_hoop("x_loc", "y_loc", radius)


def ball_rows(moments: DataFrame) -> DataFrame:
    return moments.filter(F.col("player_id") == F.lit(BALL_ID))


def near_rim(balls: DataFrame, min_height: float = 10.0, radius: float = 2.0) -> DataFrame:
    """Ball frames at least ``min_height`` ft up and within ``radius`` ft of a hoop."""
    d1 = court.landmark_distance("x_loc", "y_loc", court.HOOPS[0])
    d2 = court.landmark_distance("x_loc", "y_loc", court.HOOPS[1])
    return (balls.select("game_id", "event_id", "frame_ts", "x_loc", "y_loc", "radius",
                         d1.alias("d1"), d2.alias("d2"))
            .filter((F.col("radius") >= F.lit(min_height)) & (F.least("d1", "d2") <= F.lit(radius))))


def first_match(df: DataFrame, condition, keys=PLAY_KEYS, order: str = "frame_ts",
                out: str = "first_ts") -> DataFrame:
    """Earliest ``order`` value per group among rows meeting ``condition``."""
    return df.filter(condition).groupBy(*keys).agg(F.min(order).alias(out))


def last_match(df: DataFrame, condition, keys=PLAY_KEYS, order: str = "frame_ts",
               out: str = "last_ts") -> DataFrame:
    """Latest ``order`` value per group among rows meeting ``condition``."""
    return df.filter(condition).groupBy(*keys).agg(F.max(order).alias(out))


def rows_until(df: DataFrame, anchor_rows, keys=PLAY_KEYS, order: str = "frame_ts", out: str = "anchor_ts") -> DataFrame:
    """Rows up to and including the group's first row that meets ``anchor_rows``;
    groups without one are dropped."""
    anchors = first_match(df, anchor_rows, keys, order, out)
    return df.join(anchors, list(keys)).filter(F.col(order) <= F.col(out)).select(*df.columns, out)


def in_possession(pairs: DataFrame, radius: float = 1.0) -> DataFrame:
    """Pairs where the ball is within ``radius`` ft of the shooter (planar)."""
    return pairs.filter(F.col("pair_distance") <= F.lit(radius))


def rim_arrivals(moments: DataFrame, attempts: DataFrame) -> DataFrame:
    """The attempts whose ball reaches a rim, with the first such frame as ``rim_ts``."""
    arrivals = first_match(ball_rows(moments), rim_condition(), out="rim_ts")
    return attempts.join(arrivals, list(PLAY_KEYS))


def release_points(moments: DataFrame, attempts: DataFrame, possession: float = 1.0) -> DataFrame:
    """Per attempt: rim arrival, and the ball's position at the last possession
    frame at or before it.  Attempts lacking either are absent."""
    arrivals = saved(rim_arrivals(moments, attempts), "rim-arrivals")
    until = attempt_frames(moments, arrivals).filter(F.col("frame_ts") <= F.col("rim_ts"))
    held = in_possession(frame_pairs(until, ("rim_ts",)), possession)
    # Pairs hold one row per (play, frame_ts), so the latest frame is unique and
    # max_by keeps the aggregate hash-based (fixed-width buffers).
    return held.groupBy(*PLAY_KEYS).agg(
        F.max("msg_type").alias("msg_type"),
        F.max("shooter_id").alias("shooter_id"),
        F.max("frame_ts").alias("release_ts"),
        F.max_by("x_loc", "frame_ts").alias("x_loc"),
        F.max_by("y_loc", "frame_ts").alias("y_loc"),
        F.max("rim_ts").alias("rim_ts"),
    ).select("game_id", "event_id", "msg_type", "shooter_id", "release_ts", "x_loc", "y_loc", "rim_ts")


def release_location(moments: DataFrame, attempts: DataFrame) -> DataFrame:
    return release_points(moments, attempts).select("game_id", "event_id", "msg_type", "release_ts", "x_loc", "y_loc")


def outcome_grid(releases: DataFrame, size: float = 1.0, by: tuple[str, ...] = ()) -> DataFrame:
    """Missed and made counts per folded, binned release cell (per ``by`` group
    first, if given); empty cells absent."""
    fx, fy = court.fold_half_court("x_loc", "y_loc")
    binned = releases.select(*by, court.grid_bin(fx, size).alias("bin_x"), court.grid_bin(fy, size).alias("bin_y"),
                             "msg_type")
    return binned.groupBy(*by, "bin_x", "bin_y").agg(
        F.count_if(F.col("msg_type") == F.lit(MISSED)).alias("shots_missed"),
        F.count_if(F.col("msg_type") == F.lit(MADE)).alias("shots_made"),
    )


def sorted_grid(grid: DataFrame) -> DataFrame:
    return grid.orderBy("bin_x", "bin_y")


def shot_distribution(moments: DataFrame, events: DataFrame, player_ids: list[int] | None = None) -> DataFrame:
    """Made and missed counts per one-foot half-court cell at the release point."""
    return sorted_grid(outcome_grid(release_location(moments, shot_attempts(events, player_ids))))


def shot_distribution_by_player(moments: DataFrame, events: DataFrame,
                                player_ids: list[int] | None = None) -> DataFrame:
    """The shot chart of every shooter: made and missed counts per (player_id,
    cell), sorted by player and cell.  Same attempts, release rule and binning as
    ``shot_distribution``, so summing over players gives that chart back."""
    releases = release_points(moments, shot_attempts(events, player_ids))
    grid = outcome_grid(releases.withColumnRenamed("shooter_id", "player_id"), by=("player_id",))
    return grid.orderBy("player_id", "bin_x", "bin_y")


def shot_defenders(moments: DataFrame, releases: DataFrame) -> DataFrame:
    """Who guarded each shot of ``release_points``: the opponent nearest to the
    shooter in the release frame (ties: the lower id) and the distance in feet, both
    NULL without an opponent."""
    shots = saved(releases, "releases").select(
        "game_id", "event_id", "shooter_id", (F.col("msg_type") == MADE).alias("made"), F.col("release_ts").alias("frame_ts"))
    players = moments.filter(F.col("player_id") != BALL_ID).select(
        "game_id", "event_id", "frame_ts", "player_id", "team_id", "x_loc", "y_loc")
    on_court = players.join(shots, ["game_id", "event_id", "frame_ts"]).groupBy("game_id", "event_id").agg(
        F.max("shooter_id").alias("shooter_id"), F.max("made").alias("made"),
        F.collect_set(F.struct("player_id", "team_id", "x_loc", "y_loc")).alias("players"))
    shooter = F.filter("players", lambda p: p["player_id"] == F.col("shooter_id"))[0]
    opponents = F.filter("players", lambda p: p["team_id"] != F.col("shooter.team_id"))
    nearest = F.array_min(F.transform(opponents, lambda p: F.struct(
        court.planar_distance(p["x_loc"], p["y_loc"], F.col("shooter.x_loc"), F.col("shooter.y_loc")).alias("distance"),
        p["player_id"].alias("player_id"))))
    return on_court.withColumn("shooter", shooter).withColumn("nearest", nearest).select(
        "game_id", "event_id", "shooter_id", "made", F.col("nearest.player_id").alias("defender_id"),
        F.col("nearest.distance").alias("defender_distance"))


def pass_network(moments: DataFrame, reach: float = 1.0) -> DataFrame:
    """How often each player passes to each team mate: (team_id, passer_id,
    receiver_id, passes).

    The player nearest to the ball holds it, if within ``reach`` feet (ties: the lower
    id).  A pass is a change of holder within one team and play; frames without a
    holder do not interrupt it.  A frame that several plays share counts for the first
    of them only, and repeated rows count once."""
    rows = F.collect_set(F.struct("event_id", "player_id", "team_id", "x_loc", "y_loc"))
    frames = moments.groupBy("game_id", "frame_ts").agg(F.min("event_id").alias("event_id"), rows.alias("rows"))
    frames = frames.withColumn("rows", F.filter("rows", lambda r: r["event_id"] == F.col("event_id")))
    ball = F.filter("rows", lambda r: r["player_id"] == BALL_ID)
    frames = frames.withColumn("ball", F.get(ball, F.lit(0)))
    near = F.transform(F.filter("rows", lambda r: r["player_id"] != BALL_ID), lambda r: F.struct(
        court.planar_distance(r["x_loc"], r["y_loc"], F.col("ball.x_loc"), F.col("ball.y_loc")).alias("distance"),
        r["player_id"].alias("player_id"), r["team_id"].alias("team_id")))
    held = frames.withColumn("holder", F.array_min(F.filter(near, lambda p: p["distance"] <= reach))).filter(
        F.col("holder").isNotNull()).select("game_id", "event_id", "frame_ts", "holder.player_id", "holder.team_id")
    play = Window.partitionBy(*PLAY_KEYS).orderBy("frame_ts")
    turns = held.select("team_id", F.col("player_id").alias("receiver_id"), F.lag("player_id").over(play).alias("passer_id"),
                        F.lag("team_id").over(play).alias("passer_team"))
    passes = turns.filter((F.col("passer_id") != F.col("receiver_id")) & (F.col("passer_team") == F.col("team_id")))
    return passes.groupBy("team_id", "passer_id", "receiver_id").agg(F.count("*").alias("passes"))
