"""Ranked search for the words of many queries over all documents.

The index is cut into shards of whole documents.  In a shard, documents with the same
length normaliser ``m`` form a stratum, and each term's postings are sorted by stratum
and by term frequency.  A search bounds what every stratum can score, visits the best
strata first and stops when no other can reach the results found.  Scores are exact
integers, so ranks do not depend on how the documents are cut into shards.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksift.context import fresh_dir

# Letters, digits and everything beyond ASCII; as a pattern, and as a table for bytes
# that lower-cases A-Z and blanks whatever separates terms.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

POSTINGS = "shard long, term string, n_docs long, docs array<long>, tfs array<int>"
HITS = "item_id long, doc_id long, score long"
SHARD_WORDS = 4_000_000
BLOCK_TERMS = 1_000_000


class Numbers(dict):
    """Numbers its keys in order of first appearance."""

    def __missing__(self, key: bytes) -> int:
        self[key] = n = len(self)
        return n


def normaliser(n_terms: np.ndarray, n_docs: int, total: int) -> np.ndarray:
    """``m`` of documents by length: 100 for one of average length."""
    return 25 + 75 * n_terms * n_docs // total


def impact(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def shard_postings(shard: int, ids: list, words: list, vocabulary: Numbers, totals: tuple[int, int]) -> pa.RecordBatch:
    """The index rows of one shard.  ``words`` holds each document's term numbers.
    The row without a term lists the documents by rising ``m``, with ``m`` in place of
    frequencies; postings refer to places in that list."""
    length = np.array([len(w) for w in words])
    m = normaliser(length, *totals)
    order = np.argsort(m, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    pairs, tf = np.unique(np.concatenate(words).astype(np.int64) * len(order) + np.repeat(place, length), return_counts=True)
    term, doc = np.divmod(pairs, len(order))
    stratum = np.unique(m[order], return_inverse=True)[1]
    sort = np.lexsort((-tf, term * len(order) + stratum[doc]))
    ends = np.append(np.searchsorted(term, np.arange(len(vocabulary))), [len(term), len(term) + len(order)])
    docs = np.concatenate([doc[sort], np.array([-1 if i is None else i for i in ids])[order]])
    missing = np.concatenate([np.zeros(len(term), bool), np.array([i is None for i in ids])[order]])
    terms = pa.array([*vocabulary, None], pa.binary()).cast(pa.string())
    ends = pa.array(ends, pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(terms), shard)), terms, pa.array(np.diff(ends)).cast(pa.int64()),
        pa.ListArray.from_arrays(ends, pa.array(docs, pa.int64(), mask=missing)),
        pa.ListArray.from_arrays(ends, pa.array(np.concatenate([tf[sort], m[order]]), pa.int32()))],
        ["shard", "term", "n_docs", "docs", "tfs"])


def build_index(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The saved index of ``docs`` (``doc_id``, ``text``): one row per shard and term.

    Every row of ``docs`` with a term is indexed as a document of its own, rows that
    repeat a doc_id or have none included.  A NULL text has no terms.  Other columns
    are not read.  A task holds one shard: ``shard_words`` words, or one longer text.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("binary"), F.col("doc_id").cast("long"))

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.array([len((text.as_py() or b"").translate(FOLD).split()) for text in batch.column(0)], np.int64)
            yield pa.RecordBatch.from_pydict({"n_docs": [np.count_nonzero(n)], "total": [n.sum()]})

    totals = texts.select("text").mapInArrow(lengths, "n_docs long, total long").agg(F.sum("n_docs"), F.sum("total")).first()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 24
        ids, words, size, vocabulary = [], [], 0, Numbers()
        for batch in batches:
            for text, doc_id in zip(batch.column(0), batch.column(1).to_pylist()):
                found = (text.as_py() or b"").translate(FOLD).split()
                if not found:
                    continue
                ids.append(doc_id)
                words.append(np.fromiter(map(vocabulary.__getitem__, found), np.int32, len(found)))
                size += len(found)
                if size >= shard_words:
                    yield shard_postings(shard, ids, words, vocabulary, totals)
                    shard, ids, words, size, vocabulary = shard + 1, [], [], 0, Numbers()
        if ids:
            yield shard_postings(shard, ids, words, vocabulary, totals)

    path = fresh_dir(spark, "term-index")
    texts.mapInArrow(index, POSTINGS).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


class Shard:
    """What the queries' terms can score in one shard's documents."""

    def __init__(self, rows: pa.Table):
        self.terms = {}
        postings = []
        for term, weight, docs, tfs in zip(*(rows.column(c) for c in ("term", "weight", "docs", "tfs"))):
            if term.is_valid:
                postings.append((term.as_py(), weight.as_py(), docs.values.to_numpy(), tfs.values.to_numpy().astype(np.int64)))
            else:
                self.ids, m = docs.values, tfs.values.to_numpy().astype(np.int64)
        levels, stratum = np.unique(m, return_inverse=True)
        self.strata, self.size = len(levels), len(m)
        self.first = np.searchsorted(m, levels)
        for term, weight, docs, tfs in postings:
            level = stratum[docs]
            # Documents of a stratum with the same frequency share one impact, the
            # first of a stratum's impacts being the largest.
            new = np.flatnonzero(np.diff(level, prepend=-1) | np.diff(tfs, prepend=-1))
            gains = weight * impact(tfs[new], levels[level[new]])
            top = np.flatnonzero(np.diff(level[new], prepend=-1))
            self.terms[term] = docs, level, np.repeat(gains, np.diff(new, append=len(docs))), level[new][top], gains[top]

    def best(self, query: list[tuple[str, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents that can be among the ``k`` best; a
        document is left out only if ``k`` others score more."""
        held = [(self.terms[term], times) for term, times in query if term in self.terms]
        bound = np.zeros(self.strata, np.int64)
        for (_, _, _, strata, gains), times in held:
            bound[strata] += times * gains
        order = np.argsort(-bound, kind="stable")
        turn = np.empty(self.strata, np.int64)
        turn[order] = np.arange(self.strata)
        scores, least, at, step = np.zeros(self.size, np.int64), 1, 0, 8
        while at < self.strata and bound[order[at]] >= least:
            visited = (turn >= at) & (turn < at + step)
            for (docs, level, gains, _, _), times in held:
                now = visited[level]
                scores[docs[now]] += times * gains[now]
            if self.size > k:
                least = max(1, np.partition(scores, -k)[-k])
            at, step = at + step, step * 2
        places = np.flatnonzero(scores >= least)
        return places, scores[places]


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a saved table, whose size Spark knows when it plans a join."""
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def search(index: DataFrame, queries: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` best documents for each item of ``queries`` (``item_id``, ``text``):
    ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores by rising
    doc_id, NULL first.  Items without a match have no row.

    A document scores, for each term of the item and each time it stands there, the
    term's weight (rare terms weigh more) times an impact that grows with its frequency
    and falls with the document's length.  Texts of rows that share an item_id (NULL
    too) are one query; a NULL text has no terms.

    Queries go to the tasks in blocks of about ``block_terms`` terms, each against all
    shards.
    """
    spark = index.sparkSession
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    asked = queries.select(F.col("item_id").cast("long"), F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term"))
    asked = written(asked.groupBy("item_id", "term").agg(F.count("*").alias("times")), "query-terms")
    shards = index.where("term is null")
    n_docs = shards.agg(F.coalesce(F.sum("n_docs"), F.lit(0))).first()[0]
    held = index.join(asked, "term", "left_semi").groupBy("term").agg(F.sum("n_docs").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    weights = written(held.select("term", weight.alias("weight")), "term-weights")
    rows = index.join(weights, "term").select("shard", "term", "weight", "docs", "tfs").union(
        shards.select("shard", "term", F.lit(None).cast("long"), "docs", "tfs"))

    def block_hits(block: DataFrame) -> DataFrame:
        items = [(r.item_id, [(t.term, t.times) for t in r.terms])
                 for r in block.groupBy("item_id").agg(F.collect_list(F.struct("term", "times")).alias("terms")).collect()]
        sent = spark.sparkContext.broadcast(items)

        def answer(rows: pa.Table) -> pa.Table:
            shard = Shard(rows)
            out = [(item, *shard.best(terms, k)) for item, terms in sent.value]
            items = pa.array([item for item, places, _ in out for _ in places], pa.int64())
            places = np.concatenate([places for _, places, _ in out] or [[]]).astype(np.int64)
            scores = np.concatenate([scores for _, _, scores in out] or [[]]).astype(np.int64)
            return pa.table({"item_id": items, "doc_id": shard.ids.take(pa.array(places)), "score": scores})

        return rows.groupBy("shard").applyInArrow(answer, HITS)

    blocks = max(1, -(-asked.count() // block_terms))
    part = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    hits = block_hits(asked.where(part == 0))
    for b in range(1, blocks):
        hits = hits.union(block_hits(asked.where(part == b)))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
