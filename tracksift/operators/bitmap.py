"""Bitmap indexes: one row set per distinct value of a categorical column.

The index is a table ``(value, word_id, bits)``.  Building it is one aggregate
keyed by (value, word_id): a group holds at most 64 rows, so a value that fills a
third of the table still spreads over many groups, and the partial aggregate
combines words map-side before the shuffle.  Values compare exactly (case,
spaces and Unicode as stored) and NULL is a value of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracksift.operators import rowset
from tracksift.sources import tables

# Row ids per ranking bucket when numbering dictionary values.
DICTIONARY_BUCKET_SHIFT = 20


def bitmap_build(df: DataFrame, row_id: str, col: str) -> DataFrame:
    """Index ``df[col]``: for each value, the row set of rows holding it."""
    return (df.select(F.col(col).alias("value"), rowset.word_of(row_id).alias("word_id"),
                      rowset.bit_of(row_id).alias("bits"))
            .groupBy("value", "word_id").agg(F.bit_or("bits").alias("bits")))


def bitmap_dictionary(df: DataFrame, row_id: str, col: str) -> DataFrame:
    """Number the distinct values from 0 in order of first appearance (lowest row id).

    Values are ranked inside buckets of first row ids and each bucket is offset by
    the counts of the buckets before it, so no single task ranks all values; only
    the per-bucket counts (one row per bucket) go through a global running sum.
    """
    first = df.groupBy(F.col(col).alias("value")).agg(F.min(row_id).alias("first_row_id"))
    first = first.withColumn("bucket", F.shiftright("first_row_id", DICTIONARY_BUCKET_SHIFT))
    counts = first.groupBy("bucket").agg(F.count("*").alias("n"))
    offsets = counts.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("offset"))
    ranked = first.withColumn("local", F.row_number().over(Window.partitionBy("bucket").orderBy("first_row_id")) - 1)
    return (ranked.join(offsets, "bucket")
            .select("value", (F.col("offset") + F.col("local")).cast("int").alias("position"), "first_row_id"))


def _value_match(values: list):
    cond = None
    for v in values:
        c = F.col("value").eqNullSafe(F.lit(v).cast("string")) if v is not None else F.col("value").isNull()
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)


def bitmap_rowset(index: DataFrame, value) -> DataFrame:
    """The row set of one value; an unknown value gives an empty set."""
    return index.filter(_value_match([value])).select("word_id", "bits")


def bitmap_rowset_any(index: DataFrame, values: list) -> DataFrame:
    """The row set of rows holding any of ``values`` (their union)."""
    sel = index.filter(_value_match(values)).select("word_id", "bits")
    return sel.groupBy("word_id").agg(F.bit_or("bits").alias("bits"))


def bitmap_range_rowset(index: DataFrame, low: str | None = None, high: str | None = None) -> DataFrame:
    """The row set of rows whose value lies in [low, high] in string order (an
    open end when None): the union of the row sets of every indexed value in the
    range.  NULL cells are in no range.  The union is one aggregate by word_id,
    combined map-side, so a value holding a third of the rows adds no hot group."""
    cond = F.col("value").isNotNull()
    if low is not None:
        cond = cond & (F.col("value") >= F.lit(low))
    if high is not None:
        cond = cond & (F.col("value") <= F.lit(high))
    return index.filter(cond).groupBy("word_id").agg(F.bit_or("bits").alias("bits"))


def bitmap_range_select(index: DataFrame, low: str | None = None, high: str | None = None) -> DataFrame:
    """Member row ids of the rows whose value lies in [low, high]."""
    return rowset.members(bitmap_range_rowset(index, low, high))


def bitmap_select(index: DataFrame, values: list) -> DataFrame:
    """Member rows (value, row_id) for each asked value; unknown values give none."""
    return rowset.members(index.filter(_value_match(values)), keep=["value"])


def _asked(spark: SparkSession, values: list) -> DataFrame:
    schema = T.StructType([T.StructField("asked", T.StringType(), True)])
    return spark.createDataFrame([(v,) for v in values], schema)


def bitmap_value_count(index: DataFrame, values: list) -> DataFrame:
    """(value, n) for each asked value; 0 for a value not in the index."""
    counts = (index.filter(_value_match(values))
              .groupBy("value").agg(F.sum(F.bit_count("bits")).cast("long").alias("n")))
    asked = _asked(index.sparkSession, values)
    j = F.broadcast(asked).join(counts, asked["asked"].eqNullSafe(counts["value"]), "left")
    return j.select(F.col("asked").alias("value"), F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"))


def value_counts(index: DataFrame) -> DataFrame:
    """(value, n) for every value in the index."""
    return index.groupBy("value").agg(F.sum(F.bit_count("bits")).cast("long").alias("n"))


def save_index(index: DataFrame, path: str) -> str:
    """Save an index as the next version of the table at ``path``."""
    return tables.write_new_version(index, path)


def load_index(spark: SparkSession, path: str) -> DataFrame:
    return tables.read_latest(spark, path)


def bitmap_append(spark: SparkSession, path: str, batch: DataFrame, row_id: str, col: str) -> DataFrame:
    """Merge newly arrived rows into the saved bitmap index at ``path``.

    New words are ORed into existing (value, word_id) words, new values get new
    row sets, and the result is written as the next version.  OR is idempotent,
    so applying the same batch again leaves the index unchanged.  Row ids must be
    new (an existing row may not change its value).
    """
    new = bitmap_build(batch, row_id, col)
    if tables.exists(spark, path):
        merged = (load_index(spark, path).select("value", "word_id", "bits").unionByName(new)
                  .groupBy("value", "word_id").agg(F.bit_or("bits").alias("bits")))
    else:
        merged = new
    written = tables.write_new_version(merged, path)
    return spark.read.parquet(written)
