"""Exact removal of long repeated byte strings from a corpus.

Every string of ``width`` bytes is assigned to the smallest hash among the shorter
grams inside it, so equal strings always share that hash, whatever surrounds them.
Neighbouring strings with the same smallest hash form one segment.  Only segments
whose hash occurs more than once are looked at: equal segments are counted once,
and those that share a hash are joined in a run-length index, whose matching
statistics tell exactly which of their strings repeat.  Where too many bytes share a
hash for one task, each of their strings is counted under a key of its own instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from tracksift.context import fresh_dir
from tracksift.llm.columns import text_column
from tracksift.llm.rolling import RollingHash
from tracksift.llm.run_length_index import repeated_windows

SEGMENT = StructType([
    StructField("gram", LongType()),
    StructField("start", IntegerType()),
    StructField("size", IntegerType()),
    StructField("times", IntegerType()),
])
SEGMENTS = StructType([StructField("segments", ArrayType(SEGMENT))])
SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
CLEANED = StructType([
    StructField("n_bytes", LongType()),
    StructField("n_removed", LongType()),
    StructField("spans", ArrayType(SPAN)),
    StructField("kept", BinaryType()),
    StructField("kept_sha256", StringType()),
])
DISTINCT = "gram long, content binary, n long"
MARKED = "gram long, content binary, spans array<struct<start:int,end:int>>"
MARKS = StructType([StructField("marks", ArrayType(SPAN))])
STRINGS = "gram long, content_hash long, n long, at int, first_half long, second_half long"


class GramHashes:
    """Smallest gram hash inside each string of ``width`` bytes."""

    def __init__(self, width: int, gram: int):
        self.width, self.gram = width, gram
        self.hash = RollingHash()

    def smallest(self, low: np.ndarray) -> np.ndarray:
        reach, span = self.width - self.gram + 1, 1
        while 2 * span <= reach:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        return np.minimum(low[:len(low) - (reach - span)], low[reach - span:]) if reach > span else low

    def segments(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Runs of strings with one smallest hash: the hash, first byte, bytes, and 2
        instead of 1 if the text has that gram more than once."""
        data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        if len(data) < self.width:
            return []
        grams = self.hash.spans(data, slice(0, len(data) - self.gram + 1), slice(self.gram, None))
        low = self.smallest(grams)
        starts = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
        sizes = np.diff(starts, append=len(low)) + self.width - 1
        values, times = np.unique(grams[grams <= low.max()], return_counts=True)
        twice = np.minimum(times[np.searchsorted(values, low[starts])], 2)
        return list(zip(low[starts].view(np.int64).tolist(), starts.tolist(), sizes.tolist(), twice.tolist()))


def count_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal rows (gram, content) as one with their number, as far as they meet in
    one part of a task: what many documents share is sent on once."""
    counts: dict[tuple[int, bytes], int] = {}
    held = 0

    def flush() -> pa.RecordBatch:
        grams, contents = zip(*counts) if counts else ((), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(grams, pa.int64()), pa.array(contents, pa.binary()), pa.array(counts.values(), pa.int64())],
            ["gram", "content", "n"])

    for batch in batches:
        for key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key not in counts:
                held += len(key[1]) + 100
                counts[key] = 0
            counts[key] += 1
            if held > 32_000_000:
                yield flush()
                counts, held = {}, 0
    yield flush()


def mark_repeats(width: int, most_bytes: int = 1_000_000):
    """Function from rows (gram, content, n) sorted by gram to the contents that hold
    strings of ``width`` bytes found elsewhere, with these strings' first positions."""
    def mark(rows: dict[tuple[int, bytes], int]) -> pa.RecordBatch:
        keys = list(rows)
        found = []
        for (_, content), again in zip(keys, repeated_windows([c for _, c in keys], width)):
            if rows[keys[len(found)]] > 1:
                found.append([(0, len(content) - width + 1)])
            else:
                edges = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]])))
                found.append([tuple(e) for e in edges.reshape(-1, 2).tolist()])
        hit = [i for i, spans in enumerate(found) if spans]
        spans = [[{"start": s, "end": e} for s, e in found[i]] for i in hit]
        return pa.RecordBatch.from_arrays(
            [pa.array([keys[i][0] for i in hit], pa.int64()), pa.array([keys[i][1] for i in hit], pa.binary()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
            ["gram", "content", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[tuple[int, bytes], int] = {}
        held, last = 0, None
        for batch in batches:
            for gram, content, n in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if gram != last and held > most_bytes:
                    yield mark(rows)
                    rows, held = {}, 0
                last = gram
                if (gram, content) not in rows:
                    held += len(content)
                rows[gram, content] = rows.get((gram, content), 0) + n
        if rows:
            yield mark(rows)

    return run


def hash_strings(width: int, most_rows: int = 100_000):
    """Function from rows (gram, content_hash, content, n) to one row for each string of
    ``width`` bytes in them, with the hashes of its halves."""
    half = width // 2

    def joined(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*parts)]
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in columns], ["gram", "content_hash", "n", "at", "first_half", "second_half"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, parts, held = RollingHash(), [], 0
        for batch in batches:
            for gram, content_hash, content, n in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(content, np.uint8)
                count = len(data) - width + 1
                middle = slice(half, half + count)
                parts.append([*(np.full(count, x, np.int64) for x in (gram, content_hash, n)), np.arange(count, dtype=np.int32),
                              hashes.spans(data, slice(0, count), middle).view(np.int64),
                              hashes.spans(data, middle, slice(width, width + count)).view(np.int64)])
                held += count
                if held > most_rows:
                    yield joined(parts)
                    parts, held = [], 0
        if parts:
            yield joined(parts)

    return run


def runs(places: list[int]) -> list[dict[str, int]]:
    """Neighbouring places as spans, end exclusive."""
    at = np.sort(np.array(places))
    return [{"start": int(x[0]), "end": int(x[-1]) + 1} for x in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1)]


def mark_crowded(counted: DataFrame, width: int, shares: int = 16) -> DataFrame:
    """What ``mark_repeats`` finds, as (gram, content_hash, marks), with no limit to the
    contents of one gram: strings are told apart by 128 bits of hashes.  The places of
    one string are dealt to ``shares`` keys."""
    strings = counted.select("gram", F.xxhash64("content").alias("content_hash"), "content", "n").mapInArrow(
        hash_strings(width), STRINGS)
    string = ["gram", "first_half", "second_half"]
    repeated = strings.groupBy(string).agg(F.sum("n").alias("n")).where("n > 1").select(
        *string, F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
    places = strings.withColumn("share", F.pmod("content_hash", F.lit(shares)).cast("int"))
    places = places.join(repeated, [*string, "share"]).groupBy("gram", "content_hash").agg(F.collect_set("at").alias("at"))
    marks = text_column(F.col("at"), MARKS, lambda: lambda at: (runs(at),))
    return places.select("gram", "content_hash", marks["marks"].alias("marks"))


def cut(text: str | None, repeats: list | None, width: int) -> tuple:
    """What is left of a text without the strings that begin in ``repeats``."""
    data = (text or "").encode("utf-8", "replace")
    spans: list[list[int]] = []
    for start, end in sorted((r["start"], r["end"] + width - 1) for r in repeats or []):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(end, spans[-1][1])
        else:
            spans.append([start, end])
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at:start])
        at = end
    rest = b"".join([*kept, data[at:]])
    return (len(data), sum(e - s for s, e in spans), [{"start": s, "end": e} for s, e in spans], rest,
            hashlib.sha256(rest).hexdigest())


def remove_repeats(docs: DataFrame, *, width: int = 200, gram: int = 32, most_bytes: int = 4_000_000) -> DataFrame:
    """Each document without the bytes that lie in a string of ``width`` bytes which
    begins anywhere else too, in the same document or another.

    One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans``
    (removed bytes, end exclusive), ``kept`` (the remaining bytes, which may cut a
    character) and its ``kept_sha256``.  Strings are judged on the input, never across
    documents.  NULL counts as empty; repeated rows are documents of their own.

    A task indexes at most ``most_bytes`` that share a gram (it takes about 90 times
    that memory); beyond them strings are compared by hash.
    """
    # The text's hash tells documents apart that share an id.
    texts = docs.select(F.struct("doc_id", F.hash("text").alias("version")).alias("doc"), "text")
    found = text_column(F.col("text"), SEGMENTS, lambda: lambda text, g=GramHashes(width, gram): (g.segments(text),))
    segments = texts.select("doc", F.explode(found["segments"]).alias("s")).select("doc", "s.*")
    path = fresh_dir(docs.sparkSession, "grams")
    segments.groupBy("gram").agg(F.sum("times").alias("times"), F.sum("size").alias("bytes")).where("times > 1").select(
        "gram", (F.col("bytes") > most_bytes).alias("crowded")).write.parquet(path)
    grams = docs.sparkSession.read.parquet(path)
    shared = segments.join(grams, "gram").groupBy("doc").agg(
        F.collect_set(F.struct("gram", "start", "size", "crowded")).alias("segments"))

    # Both joins with the texts use one shuffle of them.
    data = F.col("text").cast("binary")
    contents = F.transform("segments", lambda s: F.struct(
        s["gram"].alias("gram"), s["start"].alias("start"), s["crowded"].alias("crowded"), F.substring(data, s["start"] + 1, s["size"]).alias("content")))
    pieces = texts.join(shared, "doc", "left").where("segments IS NOT NULL").select(
        "doc", F.explode(contents).alias("s")).select("doc", "s.*")
    counted = pieces.where("NOT crowded").select("gram", "content").mapInArrow(count_contents, DISTINCT)
    marked = counted.repartition("gram").sortWithinPartitions("gram").mapInArrow(mark_repeats(width), MARKED)
    marked = marked.select("gram", F.xxhash64("content").alias("content_hash"), F.col("spans").alias("marks"))
    if grams.where("crowded").head(1):
        counted = pieces.where("crowded").select("gram", "content").mapInArrow(count_contents, DISTINCT)
        marked = marked.union(mark_crowded(counted, width))
    placed = pieces.select("doc", "gram", "start", F.xxhash64("content").alias("content_hash"))
    repeats = placed.join(marked, ["gram", "content_hash"]).select("doc", F.explode(F.transform("marks", lambda m: F.struct(
        (m["start"] + F.col("start")).alias("start"), (m["end"] + F.col("start")).alias("end")))).alias("repeat"))
    repeats = repeats.groupBy("doc").agg(F.collect_set("repeat").alias("repeats"))

    both = texts.join(repeats, "doc", "left")
    cleaned = text_column(F.struct("text", "repeats"), CLEANED, lambda: lambda row: cut(row["text"], row["repeats"], width))
    return both.select("doc.doc_id", cleaned.alias("found")).select("doc_id", "found.*")
