"""Saved tables that are replaced by writing a new version.

An index that is updated in place is stored as a folder of versions,
``{path}/v=000001``, ``{path}/v=000002``, ...; readers take the newest committed
version (one with a ``_SUCCESS`` marker).  A writer never deletes earlier
versions, so an interrupted update leaves the previous version readable, and
readers never see a half-written table.  File listing goes through the Hadoop
FileSystem of the session, so any Hadoop-supported store works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def versions(spark: SparkSession, path: str, *, committed: bool = True) -> list[int]:
    """Version numbers of the table at ``path``, ascending; with ``committed=False``
    also those of interrupted writes."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if not committed or fs.exists(marker):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{VERSION_PREFIX}{version:06d}"


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    vs = versions(spark, path)
    if not vs:
        raise FileNotFoundError(f"no committed table version under {path}")
    return spark.read.parquet(version_path(path, vs[-1]))


def read_versions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of all committed versions, each with its number ``v``; none if nothing is stored."""
    schema = StructType([*schema.fields, StructField("v", IntegerType())])
    committed = versions(spark, path)
    if not committed:
        return spark.createDataFrame([], schema)
    broken = sorted({*versions(spark, path, committed=False)} - {*committed})
    rows = spark.read.schema(schema).parquet(path)
    return rows.filter(~F.col("v").isin(broken)) if broken else rows


def exists(spark: SparkSession, path: str) -> bool:
    return bool(versions(spark, path))


def next_version(spark: SparkSession, path: str) -> str:
    """Folder for the next version of the table at ``path``.  The number of an
    interrupted write is not used again."""
    vs = versions(spark, path, committed=False)
    return version_path(path, (vs[-1] + 1) if vs else 1)


def write_new_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``path``; returns its folder."""
    target = next_version(df.sparkSession, path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target
