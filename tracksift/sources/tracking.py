"""Typed scans of tracking frames, play-by-play and box-score playing time.

Sources are matched to a declared schema by column name, ignoring case and
surrounding white space, so the column order of a delivery does not matter.  No
types are inferred: every required column is cast to its declared type, a
missing column is an error that names it, and extra columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of a tracking frame row.
MOMENT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("team_id", T.LongType()),
    ("player_id", T.LongType()),
    ("x_loc", T.DoubleType()),
    ("y_loc", T.DoubleType()),
    ("radius", T.DoubleType()),
    ("game_clock", T.DoubleType()),
    ("shot_clock", T.DoubleType()),
    ("quarter", T.IntegerType()),
    ("game_id", T.LongType()),
    ("event_id", T.LongType()),
    ("frame_ts", T.TimestampType()),
]

# Play-by-play: (source name, output name, type).
PLAY_EVENT_COLUMNS: list[tuple[str, str, T.DataType]] = [
    ("game_id", "game_id", T.LongType()),
    ("event_num", "event_id", T.LongType()),
    ("msg_type", "msg_type", T.IntegerType()),
    ("player1_id", "player_id", T.LongType()),
]

MINUTES_COLUMNS: list[tuple[str, str, T.DataType]] = [
    ("game_id", "game_id", T.LongType()),
    ("player_id", "player_id", T.LongType()),
    ("sec", "sec", T.DoubleType()),
]


def _load(spark: SparkSession, path: str | list[str], fmt: str) -> DataFrame:
    reader = spark.read
    if fmt == "csv":
        # Header names, every cell read as text; the declared casts give the types.
        # A file whose header differs from the first one's is an error.
        return reader.option("header", True).option("inferSchema", False).option("enforceSchema", False).csv(path)
    return reader.format(fmt).load(path)


def conform(df: DataFrame, columns: list[tuple[str, str, T.DataType]], what: str,
            names: dict[str, str] | None = None) -> DataFrame:
    """Select and cast ``columns`` (source name, output name, type) from ``df``,
    matching source names case-insensitively after trimming white space.  ``names``
    maps source names to those that a delivery uses instead."""
    columns = [((names or {}).get(src, src).strip().lower(), dst, typ) for src, dst, typ in columns]
    by_norm: dict[str, str] = {}
    for name in df.columns:
        by_norm.setdefault(name.strip().lower(), name)
    missing = [src for src, _, _ in columns if src not in by_norm]
    if missing:
        raise ValueError(f"{what}: missing required column(s) {', '.join(missing)}")
    out: list[Column] = []
    for src, dst, typ in columns:
        col = F.col(f"`{by_norm[src]}`")
        out.append(col.cast(typ).alias(dst))
    return df.select(*out)


def moments_from(df: DataFrame) -> DataFrame:
    """Conform an already loaded frame table to the declared moments schema."""
    return conform(df, [(n, n, t) for n, t in MOMENT_COLUMNS], "moments")


def read_moments(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Scan tracking frames (one row per entity per frame; the ball is player -1)."""
    return moments_from(_load(spark, path, fmt))


def read_moments_in_order(spark: SparkSession, path: str | list[str], fmt: str = "csv",
                          names: dict[str, str] | None = None) -> DataFrame:
    """Scan tracking frames that carry no time but were delivered in order: a bigint
    ``frame_ts`` numbers the rows as they stand in the files."""
    columns = [(n, n, t) for n, t in MOMENT_COLUMNS if n != "frame_ts"]
    ordered = with_sequence(_load(spark, path, fmt), "delivered_order")
    return conform(ordered, [*columns, ("delivered_order", "frame_ts", T.LongType())], "moments", names)


def read_play_events(spark: SparkSession, path: str | list[str], fmt: str = "parquet",
                     names: dict[str, str] | None = None) -> DataFrame:
    """Scan play-by-play as (game_id, event_id, msg_type, player_id)."""
    return conform(_load(spark, path, fmt), PLAY_EVENT_COLUMNS, "play_events", names)


def read_minutes_played(spark: SparkSession, path: str | list[str], fmt: str = "parquet",
                        names: dict[str, str] | None = None) -> DataFrame:
    """Scan box-score playing time as (game_id, player_id, sec)."""
    return conform(_load(spark, path, fmt), MINUTES_COLUMNS, "minutes_played", names)


def with_sequence(df: DataFrame, name: str = "seq") -> DataFrame:
    """Attach a bigint ``seq`` that sorts rows in delivered order.

    Delivered order is file order (files sorted by name), then the row's position
    inside its file.  ``df`` must be a direct scan of files.  Parquet exposes
    each row's position (``_metadata.row_index``), so the order survives any
    split of the files into tasks: seq = file rank << 40 | row index.  Formats
    without a row index (CSV, JSON) are numbered by split instead: the splits
    (file, block start) are ranked in file order and a row's position within its
    task is taken in the same scan, before any shuffle: seq = split rank << 33 |
    position.  Only one small table of files or splits is ranked on one task.
    """
    fields = {f.name for f in df.select("_metadata").schema[0].dataType.fields}
    if "row_index" in fields:
        meta = df.select("*", F.col("_metadata.file_path").alias("__path"),
                         F.lit(0).cast("long").alias("__start"),
                         F.col("_metadata.row_index").alias("__row"))
        low_bits = 40
    else:
        meta = df.select("*", F.col("_metadata.file_path").alias("__path"),
                         F.col("_metadata.file_block_start").alias("__start"),
                         F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("__row"))
        low_bits = 33
    splits = (meta.select("__path", "__start").distinct()
              .select(F.col("__path").alias("__rank_path"), F.col("__start").alias("__rank_start"),
                      (F.row_number().over(Window.orderBy("__path", "__start")) - 1).cast("long").alias("__rank")))
    cond = (meta["__path"] == splits["__rank_path"]) & (meta["__start"] == splits["__rank_start"])
    joined = meta.join(F.broadcast(splits), cond, "inner")
    seq = F.shiftleft(F.col("__rank"), low_bits) + F.col("__row")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], seq.alias(name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
