"""Bounded training samples for the classifiers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracksift.llm.columns import text_column


def spread_sample(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows, chosen by the hash of their doc_id: the same rows on
    every run, spread over the table."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def with_texts(docs: DataFrame, chosen: DataFrame, features: Callable[[str | None], tuple],
               schema: StructType) -> DataFrame:
    """``chosen`` (a bounded sample with a doc_id) with the features of its texts.
    The sample is broadcast, so no text is shuffled."""
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = text_column(F.col("text"), schema, lambda: features)
    return texts.withColumn("found", found).select(*chosen.columns, "found.*")
