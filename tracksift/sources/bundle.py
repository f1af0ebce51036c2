"""A splittable Spark scan of binary model bundles.

Bundle layout, little-endian, no padding::

    int32 n, int32 d, n*d float32 features (row by row), n float32 targets,
    d float32 coefficients, float32 intercept

A file is checked against its header when the scan is planned (a truncated file
or a size that disagrees with n and d is an error) and is then cut into row
ranges, one input partition each, so one large file is read by many tasks.
Each task seeks to its rows and yields Arrow batches.  Files are opened through
``pyarrow.fs``, so local, HDFS and object-store paths work alike.
"""

from __future__ import annotations

import struct

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import ArrayType, FloatType, LongType, StructField, StructType

FORMAT = "model_bundle"
HEADER_BYTES = 8
DEFAULT_ROWS_PER_SPLIT = 65536
# Features and coefficients in one Arrow batch, whatever the model's width.
BATCH_BYTES = 8 << 20

SCHEMA = StructType([
    StructField("position", LongType(), False),
    StructField("features", ArrayType(FloatType(), False), False),
    StructField("y", FloatType(), False),
    StructField("coef", ArrayType(FloatType(), False), False),
    StructField("intercept", FloatType(), False),
])


def expected_size(n: int, d: int) -> int:
    return HEADER_BYTES + 4 * n * d + 4 * n + 4 * d + 4


def _open(path: str):
    from pyarrow import fs
    filesystem, inner = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
    return filesystem, inner


def _list_files(path: str) -> list[str]:
    from pyarrow import fs
    filesystem, inner = _open(path)
    info = filesystem.get_file_info(inner)
    if info.type == fs.FileType.Directory:
        sel = fs.FileSelector(inner, recursive=False)
        names = [i.path for i in filesystem.get_file_info(sel)
                 if i.type == fs.FileType.File and not i.base_name.startswith(("_", "."))]
        prefix = path[: len(path) - len(inner)] if "://" in path else ""
        return sorted(prefix + n for n in names)
    if info.type == fs.FileType.NotFound:
        raise FileNotFoundError(path)
    return [path]


def read_header(path: str) -> tuple[int, int]:
    """(n, d) of a bundle, after checking the file size against them."""
    filesystem, inner = _open(path)
    size = filesystem.get_file_info(inner).size
    if size < HEADER_BYTES:
        raise ValueError(f"{path}: truncated bundle ({size} bytes)")
    with filesystem.open_input_file(inner) as f:
        n, d = struct.unpack("<ii", f.read(HEADER_BYTES))
    if n < 0 or d < 0:
        raise ValueError(f"{path}: negative row or feature count ({n}, {d})")
    if size != expected_size(n, d):
        raise ValueError(f"{path}: size {size} does not match n={n}, d={d} ({expected_size(n, d)} bytes)")
    return n, d


class BundleSplit(InputPartition):
    def __init__(self, path: str, n: int, d: int, start: int, stop: int):
        super().__init__((path, start))
        self.path, self.n, self.d, self.start, self.stop = path, n, d, start, stop


class BundleReader(DataSourceReader):
    def __init__(self, paths: list[str], rows_per_split: int):
        self.paths = paths
        self.rows_per_split = rows_per_split

    def partitions(self):
        splits = []
        for p in self.paths:
            n, d = read_header(p)
            for start in range(0, n, self.rows_per_split):
                splits.append(BundleSplit(p, n, d, start, min(n, start + self.rows_per_split)))
        return splits or [BundleSplit("", 0, 0, 0, 0)]

    def read(self, partition: BundleSplit):
        import numpy as np
        import pyarrow as pa

        if partition.stop <= partition.start:
            return
        n, d = partition.n, partition.d
        filesystem, inner = _open(partition.path)
        with filesystem.open_input_file(inner) as f:
            def floats(place: int, count: int) -> np.ndarray:
                f.seek(HEADER_BYTES + 4 * place)
                return np.frombuffer(f.read(4 * count), dtype="<f4")

            coef, intercept = floats(n * d + n, d), floats(n * d + n + d, 1)
            step = max(1, BATCH_BYTES // (8 * max(d, 1)))
            for a in range(partition.start, partition.stop, step):
                rows = min(step, partition.stop - a)
                ends = pa.array(np.arange(rows + 1, dtype=np.int32) * d)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(a, a + rows)), pa.ListArray.from_arrays(ends, pa.array(floats(a * d, rows * d))),
                     pa.array(floats(n * d + a, rows)), pa.ListArray.from_arrays(ends, pa.array(np.tile(coef, rows))),
                     pa.array(np.repeat(intercept, rows))],
                    names=["position", "features", "y", "coef", "intercept"])


class ModelBundleDataSource(DataSource):
    """``spark.read.format("model_bundle").load(path)``; option ``rows_per_split``."""

    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        path = self.options.get("path")
        if not path:
            raise ValueError("model_bundle needs a path")
        rows = int(self.options.get("rows_per_split", DEFAULT_ROWS_PER_SPLIT))
        return BundleReader(_list_files(path), max(1, rows))


def read_model_bundle(spark: SparkSession, path: str, rows_per_split: int = DEFAULT_ROWS_PER_SPLIT) -> DataFrame:
    """Rows (position, features, y, coef, intercept) of the bundle file(s) at ``path``."""
    spark.dataSource.register(ModelBundleDataSource)
    return spark.read.format(FORMAT).option("rows_per_split", rows_per_split).load(path)
