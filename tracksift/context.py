"""Session-level helpers: shared scratch folders and checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count we are willing to ship to every executor as a broadcast side.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Spark assumes such a size where it has no estimate, or multiplies the sizes of a join's sides.
UNKNOWN_BYTES = 1 << 46


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and written intermediate tables.

    This is ``spark.checkpoint.dir``.  When the session has none and runs in local
    mode (as in tests), a private folder under the system temp directory is created
    and registered; on a cluster a missing setting is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tracksift-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root (not created yet)."""
    root = shared_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_local_dir(path: str) -> str:
    p = local_path(path)
    os.makedirs(p, exist_ok=True)
    return p


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table written under the shared root, so that later jobs need not
    compute it again and Spark knows its size when it plans a join."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def tasks_for(df: DataFrame, task_bytes: int = 4 << 20) -> int:
    """How many tasks give each about ``task_bytes`` of ``df``, by Spark's estimate of its
    size (for stored tables, that of their files); the session's number of shuffle
    partitions if there is none."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size >= UNKNOWN_BYTES:
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-size // task_bytes))


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Hint ``df`` for broadcast only after counting it; otherwise leave the join to
    a shuffle (and AQE).  Returns the frame and whether it was hinted."""
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df), True
    return df, False
