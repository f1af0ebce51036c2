"""Idempotent loading of delivered rows into a keyed, game-partitioned table.

A delivery may repeat rows, re-deliver earlier batches or bring late rows.  The
merge keeps one row per key: the batch is de-duplicated on the key and anti-joined
with the rows already stored for the games it touches (see ``of_same_games``), and
only rows that are new are appended.  Loading the same or an overlapping batch again appends nothing, and a
job that dies half-way is completed by running it again.  No stored file is ever
rewritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracksift.sources.tracking import MOMENT_COLUMNS, PLAY_EVENT_COLUMNS, moments_from

MOMENT_KEY = ["game_id", "event_id", "player_id", "frame_ts"]
PLAY_KEY = ["game_id", "event_id"]
PARTITION = "game_id"
# Games whose ids leave the same remainder are read together.
GAME_SLOTS = 1024

MOMENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in MOMENT_COLUMNS])
PLAY_SCHEMA = T.StructType([T.StructField(dst, t, True) for _, dst, t in PLAY_EVENT_COLUMNS])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and any(st.getPath().getName().startswith(f"{PARTITION}=") for st in fs.listStatus(p))


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table, columns in declared order (empty if nothing is stored)."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def of_same_games(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``stored`` that can belong to a game of ``batch``: those whose game id
    leaves a remainder by ``GAME_SLOTS`` that the batch has, too.

    Only the remainders, of which there are at most ``GAME_SLOTS``, pass through the
    driver.  They are literals in the plan, so that Spark leaves out the other
    games' folders before it reads anything."""
    slot = F.pmod(F.col(PARTITION), F.lit(GAME_SLOTS))
    slots = [r[0] for r in batch.select(slot).distinct().collect() if r[0] is not None]
    return stored.filter(slot.isin(slots))


def merge_rows(spark: SparkSession, batch: DataFrame, path: str, key: list[str], schema: T.StructType) -> int:
    """Append the rows of ``batch`` whose key is not stored yet; returns how many."""
    clean = batch.select(*schema.names).dropDuplicates(key)
    if _exists(spark, path):
        stored = of_same_games(read_keyed(spark, path, schema), batch).select(*key)
        clean = clean.join(stored, key, "left_anti")
    fresh = clean.persist()
    try:
        n = fresh.count()
        if n:
            write_by_game(fresh, path)
        return n
    finally:
        fresh.unpersist()


def write_by_game(df: DataFrame, path: str) -> None:
    """Append ``df`` to the game-partitioned table at ``path``.

    A rebalance by game lets adaptive execution gather each game's rows into few
    files (rather than one file per task and game) while splitting a game too
    large for one task across several writers."""
    df.hint("rebalance", PARTITION).write.mode("append").partitionBy(PARTITION).parquet(path)


def merge_moments(spark: SparkSession, batch: DataFrame, path: str) -> int:
    """Merge delivered tracking frames into the table at ``path`` on
    (game_id, event_id, player_id, frame_ts)."""
    return merge_rows(spark, moments_from(batch), path, MOMENT_KEY, MOMENT_SCHEMA)


def merge_play_events(spark: SparkSession, batch: DataFrame, path: str) -> int:
    """Merge typed play-by-play rows on (game_id, event_id)."""
    return merge_rows(spark, batch, path, PLAY_KEY, PLAY_SCHEMA)


def read_moments_table(spark: SparkSession, path: str) -> DataFrame:
    return read_keyed(spark, path, MOMENT_SCHEMA)
