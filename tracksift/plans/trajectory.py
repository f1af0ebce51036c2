"""Trajectory jobs over a folder of tables.

Each ``*_job(spark, data_dir)`` reads ``moments``, ``play_events``,
``minutes_played`` and ``players`` Parquet tables from ``data_dir`` and returns
a DataFrame.  The report jobs also write their report (one space-separated file)
as the current version under ``report_dir``; each run replaces the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksift.context import fresh_dir
from tracksift.functions import court
from tracksift.operators import expected, gaps, lineups
from tracksift.operators import kinematics as K
from tracksift.operators import shots as S
from tracksift.sources import reports
from tracksift.sources.tracking import read_minutes_played, read_moments, read_play_events, read_table


def _moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_moments(spark, f"{data_dir.rstrip('/')}/moments.parquet")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_play_events(spark, f"{data_dir.rstrip('/')}/play_events.parquet")


def _minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_minutes_played(spark, f"{data_dir.rstrip('/')}/minutes_played.parquet")


def _report(spark: SparkSession, df: DataFrame, report_dir: str | None, name: str, header: bool) -> DataFrame:
    path = reports.refresh_report(df, report_dir or fresh_dir(spark, name), header=header)
    return reports.read_report(spark, path, df.schema, header=header)


def _rewritten_report(spark: SparkSession, df: DataFrame, name: str, header: bool) -> DataFrame:
    """Write a report into a new folder of this run, then write it again in
    replace mode (the second write replaces the first), and read it back."""
    path = fresh_dir(spark, name)
    reports.write_report(df, path, header=header)
    reports.write_report(df, path, header=header, replace=True)
    return reports.read_report(spark, path, df.schema, header=header)


# --- scans -------------------------------------------------------------------

def read_moments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _moments(spark, data_dir)


def read_play_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events(spark, data_dir)


def read_minutes_played_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _minutes(spark, data_dir)


def with_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments with a ``seq`` column that sorts rows in delivered order."""
    from pyspark.sql import types as T

    from tracksift.sources.tracking import MOMENT_COLUMNS, conform, with_sequence
    raw = spark.read.parquet(f"{data_dir.rstrip('/')}/moments.parquet")
    cols = [(n, n, t) for n, t in MOMENT_COLUMNS] + [("seq", "seq", T.LongType())]
    return conform(with_sequence(raw), cols, "moments")


# --- per-row expressions -----------------------------------------------------

def players_only_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.players_only(_moments(spark, data_dir))


def player_and_ball_job(spark: SparkSession, data_dir: str, n_players: int = 5) -> DataFrame:
    # The chosen players are a parameter list; here the lowest ids of the roster.
    players = read_table(spark, data_dir, "players")
    ids = [r[0] for r in players.select("player_id").orderBy("player_id").limit(n_players).collect()]
    return S.player_and_ball(_moments(spark, data_dir), ids)


def feet_to_metres_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _moments(spark, data_dir)
    return m.select("game_id", "event_id", "player_id", "frame_ts",
                    court.feet_to_metres("x_loc").alias("x_m"),
                    court.feet_to_metres("y_loc").alias("y_m"),
                    court.feet_to_metres("radius").alias("z_m"))


def landmark_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    b = S.ball_rows(_moments(spark, data_dir))
    return b.select("game_id", "event_id", "frame_ts",
                    court.landmark_distance("x_loc", "y_loc", court.HOOPS[0]).alias("d1"),
                    court.landmark_distance("x_loc", "y_loc", court.HOOPS[1]).alias("d2"))


def fold_half_court_job(spark: SparkSession, data_dir: str) -> DataFrame:
    b = S.ball_rows(_moments(spark, data_dir))
    fx, fy = court.fold_half_court("x_loc", "y_loc")
    return b.select("game_id", "event_id", "frame_ts", fx.alias("fx"), fy.alias("fy"))


def grid_bin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    b = S.ball_rows(_moments(spark, data_dir))
    return b.select("game_id", "event_id", "frame_ts",
                    court.grid_bin("x_loc").alias("bin_x"), court.grid_bin("y_loc").alias("bin_y"))


def near_rim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.near_rim(S.ball_rows(_moments(spark, data_dir)))


def first_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.first_match(S.ball_rows(_moments(spark, data_dir)), S.rim_condition())


# --- track windows -----------------------------------------------------------

def step_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _moments(spark, data_dir).repartition("game_id", "player_id")
    return K.step_distance(m).select("game_id", "event_id", "player_id", "frame_ts", "step")


def speed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _moments(spark, data_dir).repartition("game_id", "player_id")
    return K.with_speed(K.step_distance(m)).select("game_id", "event_id", "player_id", "frame_ts", "speed")


def drop_speed_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    steps = K.frame_steps(_moments(spark, data_dir))
    kept = K.drop_speed_outliers(K.with_speed(steps))
    return kept.select("game_id", "event_id", "player_id", "frame_ts", "x_loc", "y_loc", "speed")


def forward_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    kin = K.smoothed_kinematics(_moments(spark, data_dir))
    return kin.select("game_id", "event_id", "player_id", "frame_ts", "speed", "smooth")


def acceleration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    kin = K.smoothed_kinematics(_moments(spark, data_dir))
    return kin.select("game_id", "event_id", "player_id", "frame_ts", "acc", "smooth_acc")


def frames_by_acceleration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.frames_by_acceleration(K.smoothed_kinematics(_moments(spark, data_dir)))


def peak_kinematics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.peak_kinematics(K.smoothed_kinematics(_moments(spark, data_dir)))


def fastest_players_job(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Peak speed and acceleration per player, written as a headerless report and
    returned as read back from it."""
    out = K.fastest_players(_moments(spark, data_dir))
    return _report(spark, out, report_dir, "fastest-players", header=False)


def player_game_kinematics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metres, peak speed and peak acceleration per player and game, in one report."""
    return K.player_game_kinematics(_moments(spark, data_dir))


# --- distance ----------------------------------------------------------------

def dedupe_frames_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.dedupe_frames(K.frame_steps(_moments(spark, data_dir)))


def game_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.game_distance(K.dedupe_frames(K.frame_steps(_moments(spark, data_dir))))


def with_playing_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = K.game_distance(K.dedupe_frames(K.frame_steps(_moments(spark, data_dir))))
    return K.with_playing_time(totals, _minutes(spark, data_dir))


def per_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.per_quarter(with_playing_time_job(spark, data_dir))


def mean_rate_per_player_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.mean_rate_per_player(per_period_job(spark, data_dir))


def distance_per_quarter_job(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Metres per quarter per player, written as a headerless report and returned
    as read back from it."""
    out = K.distance_per_quarter(_moments(spark, data_dir), _minutes(spark, data_dir))
    return _report(spark, out, report_dir, "distance-per-quarter", header=False)


# --- shots -------------------------------------------------------------------

def shot_attempts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.shot_attempts(_events(spark, data_dir))


def event_moments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = S.event_moments(_moments(spark, data_dir), S.shot_attempts(_events(spark, data_dir)))
    return frames.select("game_id", "event_id", "msg_type", "shooter_id", "player_id", "frame_ts",
                         "x_loc", "y_loc", "radius", "game_clock", "shot_clock")


def _releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.release_points(_moments(spark, data_dir), S.shot_attempts(_events(spark, data_dir)))


def _frame_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.frame_pairs(S.event_moments(_moments(spark, data_dir), S.shot_attempts(_events(spark, data_dir))))


def ball_player_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.ball_player_distance(_frame_pairs(spark, data_dir))


def in_possession_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.in_possession(_frame_pairs(spark, data_dir)).select(
        "game_id", "event_id", "frame_ts", "shooter_id", "x_loc", "y_loc", "pair_distance")


def rows_until_job(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = S.event_moments(_moments(spark, data_dir), S.shot_attempts(_events(spark, data_dir)))
    anchor = (F.col("player_id") == F.lit(S.BALL_ID)) & S.rim_condition()
    return S.rows_until(frames, anchor).select(
        "game_id", "event_id", "player_id", "frame_ts", "x_loc", "y_loc", "anchor_ts")


def last_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _releases(spark, data_dir).select("game_id", "event_id", F.col("release_ts").alias("last_ts"), "rim_ts")


def release_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _releases(spark, data_dir).select("game_id", "event_id", "msg_type", "release_ts", "x_loc", "y_loc")


def outcome_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.outcome_grid(_releases(spark, data_dir))


def sorted_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sorted_grid(outcome_grid_job(spark, data_dir))


def shot_distribution_job(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """The shot chart, written as a headed report sorted by cell and returned as
    read back from it (in file order)."""
    out = S.shot_distribution(_moments(spark, data_dir), _events(spark, data_dir))
    return _report(spark, out, report_dir, "shot-distribution", header=True)


def shot_distribution_by_player_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shot chart of every shooter, sorted by player and cell."""
    return S.shot_distribution_by_player(_moments(spark, data_dir), _events(spark, data_dir))


def shot_defenders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest opponent of every shooter when the ball was released."""
    return S.shot_defenders(_moments(spark, data_dir), _releases(spark, data_dir))


def pass_network_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who passes the ball to whom, and how often."""
    return S.pass_network(_moments(spark, data_dir))


def sprint_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often, how far and how long each player sprints in each game."""
    return K.sprint_report(_moments(spark, data_dir))


def lineup_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time on the floor and shots for and against, per five-player lineup."""
    return lineups.lineup_report(_moments(spark, data_dir), _releases(spark, data_dir))


def shots_above_expected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shots made by each player beyond what distance and defender make likely."""
    return expected.shots_above_expected(_moments(spark, data_dir), _releases(spark, data_dir))


def report_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-games and attempts that the reports leave out, each with its reason."""
    return gaps.report_gaps(_moments(spark, data_dir), _events(spark, data_dir), _minutes(spark, data_dir))


def write_report_job(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Write the sorted shot report as one headed, space-separated file and read
    it back."""
    if report_dir:
        return _report(spark, sorted_grid_job(spark, data_dir), report_dir, "shot-report", header=True)
    return _rewritten_report(spark, sorted_grid_job(spark, data_dir), "shot-report", header=True)
