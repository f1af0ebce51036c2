"""Structured Streaming jobs that keep the trajectory reports current.

Tracking frames (and, for the shot chart, play-by-play) arrive as streams, in
any order, with repeated and late rows.  The per-track results depend on the
whole track in frame order, so a late row can change values already reported.
The jobs therefore keep state as tables rather than as in-memory window state:

1. every micro-batch's frames are appended to a table partitioned by game, each
   with the file and row it was delivered in.  A batch that runs again, whether
   after a half-written attempt or under a new checkpoint, appends the same
   deliveries again, and readers count each delivery once.  Play-by-play, whose
   entries are re-sent as copies, is merged on its key (``sources.ingest``);
2. the results of only the *units* that the batch touched are recomputed from
   those tables with the batch operators and saved as the next version of the
   results.  A unit is the smallest group whose result the other rows cannot
   change: a player's game for distances and the per-game figures (repeated frames
   are removed across that player's plays), a track (game, play, player) for the
   peak speeds, and a play for the shot chart;
3. the report is a small aggregate over the newest version of every unit.

No row is dropped for lateness: a late row re-runs its unit as if it had arrived
in order.  The work per batch grows with the games it touches, not with the
history of the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracksift.context import tasks_for
from tracksift.operators import kinematics as K
from tracksift.operators import shots as S
from tracksift.sources import ingest, tables
from tracksift.sources.tracking import MOMENT_COLUMNS, PLAY_EVENT_COLUMNS

MOMENTS = "moments"
PLAYS = "play_events"
RESULTS = "results"
# Units of recomputation (see above); every key is a bigint and game_id comes first.
PLAYER_GAME = ("game_id", "player_id")
TRACK = ("game_id", "event_id", "player_id")
PLAY = ("game_id", "event_id")
# Frames are stored with where they were delivered (file and row) and are not
# de-duplicated by content: rows that the data itself repeats are all kept,
# exactly as the batch reports see them.
STATE_MOMENT_SCHEMA = T.StructType(list(ingest.MOMENT_SCHEMA.fields) + [
    T.StructField("src_file", T.StringType()), T.StructField("src_row", T.LongType())])


def moments_stream(spark: SparkSession, folder: str, schema: T.StructType | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Stream Parquet files of tracking frames from ``folder``."""
    reader = spark.readStream.schema(schema or ingest.MOMENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def play_events_stream(spark: SparkSession, folder: str, schema: T.StructType,
                       files_per_batch: int | None = None) -> DataFrame:
    """Stream Parquet files of play-by-play (delivered columns) from ``folder``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _path(state: str, name: str) -> str:
    return f"{state.rstrip('/')}/{name}"


def latest(spark: SparkSession, state: str, unit: tuple[str, ...], values: str) -> DataFrame:
    """The newest result of every unit that has one; ``values`` are the result's
    columns as DDL."""
    fields = T.StructType.fromDDL(values)
    keys = [T.StructField(k, T.LongType()) for k in unit]
    schema = T.StructType([*keys, T.StructField("found", T.BooleanType()), *fields])
    rows = tables.read_versions(spark, _path(state, RESULTS), schema)
    newest = rows.groupBy(*unit).agg(F.max(F.struct("v", "found", *fields.names)).alias("r"))
    return newest.filter("r.found").select(*unit, *[f"r.{n}" for n in fields.names])


def stored_frames(spark: SparkSession, state: str, units: DataFrame, unit: tuple[str, ...]) -> DataFrame:
    """All frames of ``units``, each delivery once, read from the folders of their games.
    A unit's frames come to one task, where both its repeated deliveries and its results
    are worked out: the frames are shuffled once, over more tasks the more there are."""
    frames = ingest.of_same_games(ingest.read_keyed(spark, _path(state, MOMENTS), STATE_MOMENT_SCHEMA), units)
    touched = frames.join(units, list(unit), "left_semi")
    return touched.repartition(tasks_for(frames, 2 << 20), *unit).distinct().select(*ingest.MOMENT_SCHEMA.names)


def _recompute(spark: SparkSession, state: str, units: DataFrame, unit: tuple[str, ...],
               per_unit: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Save new results of the touched ``units``.  Each unit also gets a row without a
    result, which holds if it has none any more."""
    us = units.persist()
    try:
        plays = ingest.of_same_games(ingest.read_keyed(spark, _path(state, PLAYS), ingest.PLAY_SCHEMA), us)
        shared = [k for k in unit if k in plays.columns]
        plays = plays.join(us.select(*shared).distinct(), shared, "left_semi")
        found = per_unit(stored_frames(spark, state, us, unit), plays).withColumn("found", F.lit(True))
        none = us.withColumn("found", F.lit(False))
        tables.write_new_version(found.unionByName(none, allowMissingColumns=True), _path(state, RESULTS))
    finally:
        us.unpersist()


def tagged_rows(moments: DataFrame, plays: DataFrame | None) -> DataFrame:
    """One stream of both inputs: (kind, m struct, p struct)."""
    m_struct = F.struct(*[F.col(n).cast(t).alias(n) for n, t in MOMENT_COLUMNS],
                        F.col("_metadata.file_path").alias("src_file"),
                        F.col("_metadata.row_index").cast("long").alias("src_row"))
    p_type = T.StructType([T.StructField(dst, t) for _, dst, t in PLAY_EVENT_COLUMNS])
    out = moments.select(F.lit("m").alias("kind"), m_struct.alias("m"), F.lit(None).cast(p_type).alias("p"))
    if plays is not None:
        names = {c.strip().lower(): c for c in plays.columns}
        p_struct = F.struct(*[F.col(f"`{names[src]}`").cast(t).alias(dst) for src, dst, t in PLAY_EVENT_COLUMNS])
        m_type = STATE_MOMENT_SCHEMA
        out = out.unionByName(plays.select(F.lit("p").alias("kind"), F.lit(None).cast(m_type).alias("m"),
                                           p_struct.alias("p")))
    return out


def apply_batch(batch: DataFrame, state: str, with_plays: bool,
                per_unit: Callable[[DataFrame, DataFrame], DataFrame], unit: tuple[str, ...]) -> None:
    """Apply one micro-batch of the tagged stream (see ``tagged_rows``) to the state
    under ``state``.  Running it again with the same batch, as happens when a batch
    is retried after a failure, leaves the reports unchanged.  The delivered files are
    read again where needed: kept in memory or on disk, their rows take many times the
    room."""
    spark = batch.sparkSession
    m = batch.filter(F.col("kind") == "m").select("m.*")
    p = batch.filter(F.col("kind") == "p").select("p.*")
    ingest.write_by_game(m, _path(state, MOMENTS))
    if with_plays:
        ingest.merge_rows(spark, p, _path(state, PLAYS), ingest.PLAY_KEY, ingest.PLAY_SCHEMA)
    touched = m.select(*unit)
    if with_plays and all(k in p.columns for k in unit):
        touched = touched.unionByName(p.select(*unit))
    _recompute(spark, state, touched.dropna().distinct(), unit, per_unit)


def start(moments: DataFrame, plays: DataFrame | None, state: str, checkpoint: str,
          per_unit: Callable[[DataFrame, DataFrame], DataFrame], unit: tuple[str, ...],
          available_now: bool = True):
    """Start the streaming query that maintains the state tables under ``state``;
    ``per_unit`` computes the results of the units (keyed by ``unit``) whose
    frames and plays it is given."""

    def each_batch(batch: DataFrame, _epoch: int) -> None:
        apply_batch(batch, state, plays is not None, per_unit, unit)

    writer = tagged_rows(moments, plays).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# --- the reports ----------------------------------------------------------------

DISTANCE = "metres double"
PEAKS = "max_speed double, max_acc double"
GAME_FIGURES = f"{DISTANCE}, {PEAKS}"
RELEASE = "msg_type int, release_ts timestamp, x_loc double, y_loc double"


def _steps(moments: DataFrame) -> DataFrame:
    """The steps of frames that ``stored_frames`` has brought together by track."""
    return K.step_distance(K.players_only(moments))


def game_metres(moments: DataFrame, _plays: DataFrame) -> DataFrame:
    return K.game_distance(K.dedupe_frames(_steps(moments))).select("player_id", "metres", "game_id")


def track_peaks(moments: DataFrame, _plays: DataFrame) -> DataFrame:
    kin = K.smooth_steps(_steps(moments))
    return kin.groupBy("player_id", "game_id", "event_id").agg(F.max("smooth").alias("max_speed"),
                                                               F.max("smooth_acc").alias("max_acc")) \
        .select("player_id", "event_id", "max_speed", "max_acc", "game_id")


def game_figures(moments: DataFrame, _plays: DataFrame) -> DataFrame:
    return K.game_kinematics(_steps(moments))


def game_releases(moments: DataFrame, plays: DataFrame) -> DataFrame:
    return S.release_location(moments, S.shot_attempts(plays)).select("event_id", "msg_type", "release_ts", "x_loc", "y_loc", "game_id")


def start_distance(moments: DataFrame, state: str, checkpoint: str, available_now: bool = True):
    return start(moments, None, state, checkpoint, game_metres, PLAYER_GAME, available_now)


def start_fastest(moments: DataFrame, state: str, checkpoint: str, available_now: bool = True):
    return start(moments, None, state, checkpoint, track_peaks, TRACK, available_now)


def start_game_figures(moments: DataFrame, state: str, checkpoint: str, available_now: bool = True):
    return start(moments, None, state, checkpoint, game_figures, PLAYER_GAME, available_now)


def start_shots(moments: DataFrame, plays: DataFrame, state: str, checkpoint: str, available_now: bool = True):
    return start(moments, plays, state, checkpoint, game_releases, PLAY, available_now)


def distance_report(spark: SparkSession, state: str, minutes: DataFrame) -> DataFrame:
    """Current metres per quarter per player from the state under ``state``."""
    totals = latest(spark, state, PLAYER_GAME, DISTANCE)
    rates = K.mean_rate_per_player(K.per_quarter(K.with_playing_time(totals, minutes)))
    return rates.select("player_id", F.col("rate").alias("avg_distance_per_quarter"))


def fastest_report(spark: SparkSession, state: str) -> DataFrame:
    peaks = latest(spark, state, TRACK, PEAKS)
    return peaks.groupBy("player_id").agg(F.round(F.max("max_speed"), 2).alias("highest_speed"),
                                          F.round(F.max("max_acc"), 2).alias("highest_acc"))


def game_figures_report(spark: SparkSession, state: str) -> DataFrame:
    """Current metres, peak speed and peak acceleration per player and game."""
    return latest(spark, state, PLAYER_GAME, GAME_FIGURES).select("player_id", "game_id", "metres", "max_speed", "max_acc")


def shot_report(spark: SparkSession, state: str) -> DataFrame:
    return S.sorted_grid(S.outcome_grid(latest(spark, state, PLAY, RELEASE)))
