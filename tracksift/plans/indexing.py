"""Index jobs over the ``ledger_rows`` table of a data folder.

``ledger_rows`` has a unique, non-negative ``row_id``, categorical ``status`` and
``channel`` columns and an ``amount`` column of decimal text.  The jobs build
bitmap indexes of the categorical columns and a bit-sliced index of the amount
(scale 100, so amounts are whole cents), save them, and answer equality, range,
count and sum queries from the index tables alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksift.context import fresh_dir
from tracksift.functions.fixed import fixed_point
from tracksift.operators import bitmap, bitslice, rowset
from tracksift.operators.group_summary import group_summary
from tracksift.sources.tracking import read_table

TABLE = "ledger_rows"
ROW_ID = "row_id"
CENTS = 100


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def _status_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return bitmap.bitmap_build(_ledger(spark, data_dir), ROW_ID, "status")


def _sets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ledger = _ledger(spark, data_dir)
    a = bitmap.bitmap_rowset(bitmap.bitmap_build(ledger, ROW_ID, "status"), "shipped")
    b = bitmap.bitmap_rowset(bitmap.bitmap_build(ledger, ROW_ID, "channel"), "ch-00")
    return a, b


def rowset_and_job(spark: SparkSession, data_dir: str) -> DataFrame:
    a, b = _sets(spark, data_dir)
    return rowset.rowset_and(a, b)


def rowset_or_job(spark: SparkSession, data_dir: str) -> DataFrame:
    a, b = _sets(spark, data_dir)
    return rowset.rowset_or(a, b)


def rowset_and_not_job(spark: SparkSession, data_dir: str) -> DataFrame:
    a, b = _sets(spark, data_dir)
    return rowset.rowset_and_not(a, b)


def bitmap_build_job(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """Build the status index, save it and return it as reloaded."""
    path = index_dir or fresh_dir(spark, "status-bitmap")
    bitmap.save_index(_status_index(spark, data_dir), path)
    return bitmap.load_index(spark, path).select("value", "word_id", "bits")


def bitmap_dictionary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bitmap.bitmap_dictionary(_ledger(spark, data_dir), ROW_ID, "status")


def bitmap_select_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bitmap.bitmap_select(_status_index(spark, data_dir), ["shipped", "Shipped", None, "unknown"])


def bitmap_range_select_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row ids whose channel lies between 'ch-05' and 'ch-12' (string order),
    from the channel index."""
    index = bitmap.bitmap_build(_ledger(spark, data_dir), ROW_ID, "channel")
    return bitmap.bitmap_range_select(index, "ch-05", "ch-12")


def bitmap_value_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bitmap.bitmap_value_count(_status_index(spark, data_dir), ["shipped", "open", " open", None, "unknown"])


def index_value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _ledger(spark, data_dir)
    parts = [bitmap.value_counts(bitmap.bitmap_build(ledger, ROW_ID, c)).select(F.lit(c).alias("column"), "value", "n")
             for c in ("channel", "status")]
    return parts[0].unionByName(parts[1])


def fixed_point_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ledger(spark, data_dir).select(ROW_ID, fixed_point("amount", CENTS).alias("scaled"))


def _amount_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return bitslice.bitslice_build(_ledger(spark, data_dir), ROW_ID, "amount", CENTS)


def _amount_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return bitslice.bitslice_words(_ledger(spark, data_dir), ROW_ID, "amount", CENTS)


def bitslice_build_job(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """Build the amount index, save it with its offset and width, return it reloaded."""
    path = index_dir or fresh_dir(spark, "amount-bitslice")
    bitslice.save_index(_amount_index(spark, data_dir), path)
    return bitslice.load_index(spark, path).select("slice", "word_id", "bits", "offset", "n_bits")


def bitslice_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bitslice.bitslice_range(_amount_words(spark, data_dir), "1000.00", CENTS)


def bitslice_between_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bitslice.bitslice_between(_amount_words(spark, data_dir), "100.00", "1000.00", CENTS)


def bitslice_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    mask = bitmap.bitmap_rowset(_status_index(spark, data_dir), "shipped")
    return bitslice.bitslice_filter(_amount_index(spark, data_dir), mask)


def bitslice_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bitslice.bitslice_sum(_amount_words(spark, data_dir))


def indexed_filtered_sum_job(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """Count and total of amounts for status = 'shipped', channel in (ch-00, ch-01)
    and 100.00 <= amount < 5000.00, answered from saved index tables only."""
    root = index_dir or fresh_dir(spark, "ledger-indexes")
    ledger = _ledger(spark, data_dir)
    bitmap.save_index(bitmap.bitmap_build(ledger, ROW_ID, "status"), f"{root}/status")
    bitmap.save_index(bitmap.bitmap_build(ledger, ROW_ID, "channel"), f"{root}/channel")
    bitslice.save_index(bitslice.bitslice_words(ledger, ROW_ID, "amount", CENTS), f"{root}/amount")
    return filtered_sum_from_indexes(spark, root)


def filtered_sum_from_indexes(spark: SparkSession, root: str) -> DataFrame:
    """The filtered count and sum, reading only the saved index tables under ``root``."""
    status = bitmap.load_index(spark, f"{root}/status")
    channel = bitmap.load_index(spark, f"{root}/channel")
    amount = bitslice.load_index(spark, f"{root}/amount")
    shipped = bitmap.bitmap_rowset(status, "shipped")
    channels = bitmap.bitmap_rowset_any(channel, ["ch-00", "ch-01"])
    amounts = bitslice.bitslice_interval(amount, "100.00", "5000.00", CENTS, lo_inclusive=True, hi_inclusive=False)
    mask = rowset.rowset_and(rowset.rowset_and(shipped, channels), amounts)
    return bitslice.bitslice_sum(bitslice.bitslice_filter(amount, mask))


def indexed_group_report_job(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """Count, total, smallest, median and largest amount of every channel, answered
    from saved index tables only."""
    root = index_dir or fresh_dir(spark, "ledger-indexes")
    ledger = _ledger(spark, data_dir)
    bitmap.save_index(bitmap.bitmap_build(ledger, ROW_ID, "channel"), f"{root}/channel")
    bitslice.save_index(bitslice.bitslice_words(ledger, ROW_ID, "amount", CENTS), f"{root}/amount")
    report = group_summary(bitmap.load_index(spark, f"{root}/channel"), bitslice.load_index(spark, f"{root}/amount"))
    return report.select(F.col("value").alias("channel"), "n_rows", "n", "total", F.col("smallest").alias("min_cents"),
                         F.col("median").alias("median_cents"), F.col("largest").alias("max_cents"))
