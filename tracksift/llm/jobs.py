"""The operators applied to a folder of Parquet tables, one result row per document
(or per piece of one)."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tracksift.llm.columns import with_fields
from tracksift.llm.decontaminate import FOUND as CONTAMINATION
from tracksift.llm.decontaminate import contamination
from tracksift.llm.exact_copies import exact_copies
from tracksift.llm.jaccard_join import near_duplicates
from tracksift.llm.lexical_search import build_index, search
from tracksift.llm.packing import pack
from tracksift.llm.quality_rules import fit_rules, quality_report
from tracksift.llm.repeats import remove_repeats
from tracksift.llm.secret_scan import secret_spans
from tracksift.llm.token_counts import FOUND as COUNTS
from tracksift.llm.token_counts import token_count
from tracksift.llm.toxicity import toxicity


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    docs = table(spark, data_dir, "documents")
    found = contamination(table(spark, data_dir, "benchmark"), F.col("text"))
    report = with_fields(docs, found, CONTAMINATION, ["doc_id"])
    return report.select("doc_id", "n_words", "n_hit", "n_items",
                         F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: counts by fixed pattern and all spans."""
    docs = table(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "literal")
    return docs.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                       listed(F.col("found")).alias("spans"))


def token_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each document in bytes and in tokens, and whether it exceeds 512 tokens."""
    docs = table(spark, data_dir, "documents")
    counted = with_fields(docs, token_count(docs, tokenizer_file("byte_bpe_50k.json")), COUNTS, ["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each array of ids as little-endian 32-bit integers."""
    values, ends = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents' pieces in training sequences of at most 4096 tokens, with a
    checksum in place of their ids."""
    packed = pack(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document.  A quarter of the ids is held out of training."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    score = toxicity(docs, labels, ~held_out)
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", F.expr("int(score >= 0.3)"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    docs = table(spark, data_dir, "documents")
    report = quality_report(docs, fit_rules(docs, table(spark, data_dir, "labels")))
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes found elsewhere."""
    cleaned = remove_repeats(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"))


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text; the latest document of each stays."""
    return exact_copies(table(spark, data_dir, "documents"), keep_largest=True)


def search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by its words."""
    return search(build_index(table(spark, data_dir, "documents")), table(spark, data_dir, "benchmark"))
