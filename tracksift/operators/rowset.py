"""Row sets as tables of 64-bit words.

A row set is a DataFrame ``(word_id bigint, bits bigint)``: row ``r`` belongs to
the set iff ``word_id = r >> 6`` and bit ``r & 63`` of ``bits`` is set (bit 63 is
the sign bit).  There is one row per word and all-zero words are absent, so a
set costs one row per 64 ids that hold at least one member.  Set algebra is a
join or union on ``word_id`` followed by bitwise arithmetic; Spark's own bitmap
functions offer no complement or member listing, which the index queries need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 64


def word_of(row_id: Column | str) -> Column:
    c = F.col(row_id) if isinstance(row_id, str) else row_id
    return F.shiftright(c, 6)


def bit_of(row_id: Column | str) -> Column:
    """The single-bit word mask of a row id (1 << (row_id & 63))."""
    c = F.col(row_id) if isinstance(row_id, str) else row_id
    return shl(F.lit(1).cast("long"), c.bitwiseAND(F.lit(63)).cast("int"))


def shl(value: Column, bits: Column) -> Column:
    """value << bits with a Column shift count."""
    return F.call_function("shiftleft", value, bits)


def shr(value: Column, bits: Column) -> Column:
    """Arithmetic value >> bits with a Column shift count."""
    return F.call_function("shiftright", value, bits)


def from_rows(df: DataFrame, row_id: str = "row_id") -> DataFrame:
    """The row set of the ids in ``df[row_id]`` (ids must be non-negative)."""
    return (df.select(word_of(row_id).alias("word_id"), bit_of(row_id).alias("bits"))
            .groupBy("word_id").agg(F.bit_or("bits").alias("bits")))


def rowset_and(a: DataFrame, b: DataFrame) -> DataFrame:
    """Intersection: words present in both, ANDed; empty words dropped."""
    j = a.select("word_id", F.col("bits").alias("a")).join(b.select("word_id", F.col("bits").alias("b")), "word_id")
    return (j.select("word_id", F.col("a").bitwiseAND(F.col("b")).alias("bits"))
            .filter(F.col("bits") != F.lit(0)))


def rowset_or(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union: words of either side, ORed."""
    return (a.select("word_id", "bits").unionByName(b.select("word_id", "bits"))
            .groupBy("word_id").agg(F.bit_or("bits").alias("bits")))


def rowset_and_not(a: DataFrame, b: DataFrame) -> DataFrame:
    """Difference a \\ b: words of ``a`` without a match in ``b`` are kept whole."""
    j = a.select("word_id", F.col("bits").alias("a")).join(
        b.select("word_id", F.col("bits").alias("b")), "word_id", "left")
    bits = F.col("a").bitwiseAND(F.bitwise_not(F.coalesce(F.col("b"), F.lit(0).cast("long"))))
    return j.select("word_id", bits.alias("bits")).filter(F.col("bits") != F.lit(0))


def popcount(rowset: DataFrame) -> DataFrame:
    """One row: the number of members."""
    return rowset.agg(F.coalesce(F.sum(F.bit_count("bits")), F.lit(0)).cast("long").alias("n"))


def members(rowset: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Expand a row set (optionally with extra columns) into one row per member id."""
    keep = keep or []
    bit = F.explode(F.filter(F.sequence(F.lit(0), F.lit(63)),
                             lambda i: shr(F.col("bits"), i).bitwiseAND(F.lit(1)) == F.lit(1))).alias("bit")
    exploded = rowset.select(*keep, "word_id", bit)
    return exploded.select(*keep, (F.col("word_id") * F.lit(WORD_BITS) + F.col("bit")).alias("row_id"))
