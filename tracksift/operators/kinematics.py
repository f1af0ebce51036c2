"""Distance, speed and acceleration along player tracks.

A *track* is the frames of one (game_id, event_id, player_id) in ``frame_ts``
order.  Plays overlap, so the same physical frame can appear in two plays; steps
are therefore computed per play first and repeated frames are removed after
stepping, never across plays.

Partitioning: every operator here needs its rows clustered by a superset of
(game_id, player_id).  ``cluster_by_player_game`` hash-partitions once on that
pair, and the track windows, the duplicate-frame aggregate and the per-game sums
all reuse that one exchange.  A (game, player) pair holds one player's frames of
one game, which the length of a game bounds however much data there is; within
it the unit of ordered work is one track, whose rows one task processes (the
window buffers spill to disk rather than fail).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracksift.context import tasks_for
from tracksift.functions import court

BALL_ID = -1
TRACK_KEYS = ("game_id", "event_id", "player_id")
ORDER = "frame_ts"
# Columns that identify one physical frame of one player, across plays.
FRAME_KEYS = ("player_id", "x_loc", "y_loc", "quarter", "game_clock", "shot_clock", "game_id")
FPS = 25.0
# Position of a row within its track, assigned by step_distance.
POS = "pos"


def track_window(keys=TRACK_KEYS, order: str = ORDER):
    return Window.partitionBy(*keys).orderBy(order)


def cluster_by_player_game(df: DataFrame) -> DataFrame:
    """One hash exchange on (game_id, player_id) that later track windows and
    per-player-game aggregates reuse.  More rows make more tasks, not larger ones: the
    windows and aggregates of a task hold all its rows in memory."""
    return df.repartition(tasks_for(df), "game_id", "player_id")


def players_only(moments: DataFrame, ball_id: int = BALL_ID) -> DataFrame:
    """Drop ball rows and the unused team column."""
    return moments.filter(F.col("player_id") != F.lit(ball_id)).drop("team_id")


def step_distance(df: DataFrame, keys=TRACK_KEYS, order: str = ORDER, out: str = "step") -> DataFrame:
    """Planar distance (feet) from the previous row of the track; NULL first.

    Also numbers the rows of each track as ``pos`` in the same pass.  Exact copies
    of a frame tie on ``frame_ts``; ``pos`` fixes one order among them (the
    copies are interchangeable), so that later windows over the derived columns
    see the same sequence: the first copy carries the step, the next a step of 0.
    """
    w = track_window(keys, order)
    dx = F.col("x_loc") - F.lag("x_loc").over(w)
    dy = F.col("y_loc") - F.lag("y_loc").over(w)
    # One select, so both expressions come from the same Window node and sort.
    return df.select("*", F.row_number().over(w).alias(POS), F.sqrt(dx * dx + dy * dy).alias(out))


def with_speed(df: DataFrame, step: str = "step", out: str = "speed", fps: float = FPS) -> DataFrame:
    """Instantaneous speed in m/s: step feet x 0.3048 x frames per second."""
    return df.withColumn(out, court.speed(step, fps))


def drop_speed_outliers(df: DataFrame, max_speed: float = 12.0, col: str = "speed") -> DataFrame:
    """Keep rows with speed <= max_speed; NULL speeds (track starts) are dropped too."""
    return df.filter(F.col(col) <= F.lit(max_speed))


def forward_mean(df: DataFrame, col: str, out: str, rows: int = 10,
                 keys=TRACK_KEYS, order: str = ORDER) -> DataFrame:
    """Mean of this row and the next ``rows - 1`` rows of the track (fewer at its
    end); NULLs are ignored by the mean."""
    w = track_window(keys, order).rowsBetween(0, rows - 1)
    return df.withColumn(out, F.avg(col).over(w))


def acceleration(df: DataFrame, col: str = "smooth", out: str = "acc", fps: float = FPS,
                 keys=TRACK_KEYS, order: str = ORDER) -> DataFrame:
    """Signed change of ``col`` from the previous row of the track, per frame time."""
    w = track_window(keys, order)
    return df.withColumn(out, (F.col(col) - F.lag(col).over(w)) * F.lit(fps))


def smoothed_kinematics(moments: DataFrame, max_speed: float = 12.0, rows: int = 10) -> DataFrame:
    """Player rows kept after the speed filter, with speed, smooth (forward mean of
    speed), acc and smooth_acc (forward mean of acc).  The time step stays one
    frame across dropped rows.  Repeated rows are not removed."""
    return smooth_steps(frame_steps(moments), max_speed, rows)


def smooth_steps(steps: DataFrame, max_speed: float = 12.0, rows: int = 10) -> DataFrame:
    """The kinematics of ``smoothed_kinematics`` from already stepped tracks (the
    output of ``frame_steps``), so that other reports can share the stepping."""
    kept = drop_speed_outliers(with_speed(steps), max_speed)
    smooth = forward_mean(kept, "speed", "smooth", rows, order=POS)
    acc = acceleration(smooth, "smooth", "acc", order=POS)
    return forward_mean(acc, "acc", "smooth_acc", rows, order=POS)


def ranked_copies(steps: DataFrame) -> DataFrame:
    """Number the frames of each (game, player) as ``turn``, in the order that decides
    which copy of a frame stays: (frame_ts, event_id), then place in the track.  A
    number instead of a struct lets the aggregate over copies hash its rows."""
    order = Window.partitionBy("game_id", "player_id").orderBy(ORDER, "event_id", POS)
    return steps.withColumn("turn", F.row_number().over(order))


def dedupe_frames(steps: DataFrame) -> DataFrame:
    """One row per repeated physical frame: the copy with the lowest
    (frame_ts, event_id) and, of exact copies, the first in its track, even if its
    step is NULL.  NULL clocks compare equal."""
    first = [F.min_by(c, "turn").alias(c) for c in ("event_id", ORDER, "step")]
    out = ranked_copies(steps).groupBy(*FRAME_KEYS).agg(*first)
    return out.select("player_id", "game_id", "event_id", ORDER, "quarter", "game_clock", "shot_clock", "x_loc", "y_loc", "step")


def frame_steps(moments: DataFrame) -> DataFrame:
    """Player rows with their step, clustered by (game_id, player_id)."""
    return step_distance(cluster_by_player_game(players_only(moments)))


def game_distance(deduped: DataFrame) -> DataFrame:
    """Metres per (player_id, game_id): 0.3048 x the sum of kept steps (0 if none)."""
    total = F.coalesce(F.sum("step"), F.lit(0.0)) * F.lit(court.FEET_TO_METRES)
    return deduped.groupBy("player_id", "game_id").agg(total.alias("metres"))


def with_playing_time(totals: DataFrame, minutes: DataFrame) -> DataFrame:
    """Inner join of per-game totals with seconds played; repeated box-score lines
    count once and player-games without a line are dropped."""
    lines = minutes.select("game_id", "player_id", "sec").dropDuplicates(["game_id", "player_id"])
    return totals.join(lines, ["player_id", "game_id"], "inner").select("player_id", "game_id", "metres", "sec")


def per_quarter(played: DataFrame, period: float = court.QUARTER_SECONDS) -> DataFrame:
    """metres x period / sec rounded half up to a bigint; NULL when sec is 0."""
    return played.select("player_id", "game_id", court.per_period("metres", "sec", period).alias("per_quarter"))


def mean_rate_per_player(rates: DataFrame) -> DataFrame:
    """Unweighted mean of the non-NULL per-game values, truncated toward zero."""
    return rates.groupBy("player_id").agg(
        F.avg("per_quarter").cast("int").alias("rate"),
        F.count("per_quarter").alias("n_games"),
    )


def distance_per_quarter(moments: DataFrame, minutes: DataFrame) -> DataFrame:
    """How far each player runs per 12-minute quarter, in metres, averaged over games."""
    totals = game_distance(dedupe_frames(frame_steps(moments)))
    rates = mean_rate_per_player(per_quarter(with_playing_time(totals, minutes)))
    return rates.select("player_id", F.col("rate").alias("avg_distance_per_quarter"))


def round_half_up(col: Column | str, digits: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, digits)


def peak_kinematics(kin: DataFrame) -> DataFrame:
    """Per player: maximum smoothed speed and maximum signed smoothed acceleration,
    each rounded half up to 2 decimals."""
    return kin.groupBy("player_id").agg(
        round_half_up(F.max("smooth"), 2).alias("max_speed"),
        round_half_up(F.max("smooth_acc"), 2).alias("max_acc"),
    )


def fastest_players(moments: DataFrame) -> DataFrame:
    """Peak smoothed speed and acceleration of every player."""
    peaks = peak_kinematics(smoothed_kinematics(moments))
    return peaks.select("player_id", F.col("max_speed").alias("highest_speed"),
                        F.col("max_acc").alias("highest_acc"))


def frames_by_acceleration(kin: DataFrame, limit: int | None = None) -> DataFrame:
    """Kept frames with a smoothed acceleration, highest first (ties by key)."""
    out = (kin.filter(F.col("smooth_acc").isNotNull())
           .select("game_id", "event_id", "player_id", "frame_ts", "smooth_acc")
           .orderBy(F.desc("smooth_acc"), "game_id", "event_id", "player_id", "frame_ts"))
    return out.limit(limit) if limit is not None else out


def player_game_kinematics(moments: DataFrame, max_speed: float = 12.0, rows: int = 10) -> DataFrame:
    """The figures of ``game_kinematics`` from tracking frames."""
    return game_kinematics(frame_steps(moments), max_speed, rows)


def game_kinematics(steps: DataFrame, max_speed: float = 12.0, rows: int = 10) -> DataFrame:
    """Per player and game: metres covered (as ``game_distance``) with the peak
    smoothed speed and peak signed smoothed acceleration of that game (as
    ``peak_kinematics``, per game), NULL peaks when no frame survives the speed
    filter.

    One pass: the speed filter is not applied as a filter but as a flag, and the
    smoothing windows run over the kept rows' running count ``kpos`` (a RANGE
    frame of ``rows`` consecutive kept rows, in which dropped rows carry NULL),
    so every row stays available for the duplicate-frame choice.  A single
    aggregate per physical frame then picks the surviving copy's step and the
    largest peaks among the copies, and a second one sums and maximises per
    (player, game).  Everything reuses the one (game_id, player_id) exchange of
    ``frame_steps``."""
    steps = with_speed(steps)
    track = track_window(order=POS)
    kept = F.coalesce(F.col("speed") <= F.lit(max_speed), F.lit(False))
    kin = steps.withColumn("kept", kept).withColumn(
        "kpos", F.sum(F.col("kept").cast("long")).over(track.rowsBetween(Window.unboundedPreceding, 0)))
    by_kept = Window.partitionBy(*TRACK_KEYS).orderBy("kpos").rangeBetween(0, rows - 1)
    kin = kin.withColumn("smooth", F.when(F.col("kept"), F.avg(F.when(F.col("kept"), F.col("speed"))).over(by_kept)))
    # The previous kept row is the only row of kpos - 1 with a smooth value.
    before = F.max("smooth").over(Window.partitionBy(*TRACK_KEYS).orderBy("kpos").rangeBetween(-1, -1))
    kin = kin.withColumn("acc", F.when(F.col("kept"), (F.col("smooth") - before) * F.lit(FPS)))
    kin = kin.withColumn("smooth_acc", F.when(F.col("kept"), F.avg("acc").over(by_kept)))
    per_frame = ranked_copies(kin).groupBy(*FRAME_KEYS).agg(
        F.min_by("step", "turn").alias("step"), F.max("smooth").alias("smooth"), F.max("smooth_acc").alias("smooth_acc"))
    total = F.coalesce(F.sum("step"), F.lit(0.0)) * F.lit(court.FEET_TO_METRES)
    return per_frame.groupBy("player_id", "game_id").agg(
        total.alias("metres"),
        round_half_up(F.max("smooth"), 2).alias("max_speed"),
        round_half_up(F.max("smooth_acc"), 2).alias("max_acc"),
    )


def sprint_report(moments: DataFrame, least_speed: float = 6.0, max_speed: float = 12.0, least_seconds: float = 1.0,
                  max_gap: float = 0.2) -> DataFrame:
    """Per player and game: number of sprints, metres and seconds sprinted (0 if none).

    A player's frames of a game form one track across its plays.  A sprint is a run of
    frames at ``least_speed`` m/s or more, at most ``max_gap`` seconds apart, that lasts
    ``least_seconds``; frames without a step or above ``max_speed`` are skipped.  One
    exchange on (game_id, player_id) serves the copies, the windows and the totals."""
    w = Window.partitionBy("game_id", "player_id").orderBy("at")
    frames = cluster_by_player_game(players_only(moments)).groupBy("game_id", "player_id", F.unix_micros(ORDER).alias("at")).agg(
        F.min_by("x_loc", "event_id").alias("x"), F.min_by("y_loc", "event_id").alias("y"))
    gap = F.lit(round(max_gap * 1e6))
    near = F.col("at") - F.lag("at").over(w) <= gap
    steps = frames.withColumn("step", F.when(near, court.planar_distance("x", "y", F.lag("x").over(w), F.lag("y").over(w))))
    pace = court.speed("step", FPS)
    steps = steps.withColumn("fast", F.when(pace <= max_speed, pace >= least_speed))
    before = F.last(F.when(F.col("fast").isNotNull(), F.struct("at", "fast")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    steps = steps.withColumn("before", before)
    goes_on = F.coalesce(F.col("before.fast") & (F.col("at") - F.col("before.at") <= gap), F.lit(False))
    run = F.when(F.col("fast"), F.count_if(F.col("fast") & ~goes_on).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = steps.withColumn("run", run).groupBy("game_id", "player_id", "run").agg(
        (F.max("at") - F.min("at")).alias("micros"), F.sum("step").alias("feet"))
    sprint = F.col("run").isNotNull() & (F.col("micros") >= round(least_seconds * 1e6))
    return runs.groupBy("player_id", "game_id").agg(
        F.count_if(sprint).alias("sprints"),
        F.sum(F.when(sprint, court.feet_to_metres("feet")).otherwise(0.0)).alias("metres"),
        F.sum(F.when(sprint, F.col("micros") / 1e6).otherwise(0.0)).alias("seconds"))
