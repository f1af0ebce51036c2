"""Packing documents into fixed-length training sequences by column generation.

Documents are tokenized and cut into pieces of at most one sequence.  The pieces'
lengths form a histogram of size classes, and packing it is a cutting-stock
problem: a linear program over patterns (how many pieces of each class share a
sequence), whose new patterns are priced by a knapsack dynamic program.  The
rounded patterns are then dealt to the pieces by their rank within their class.
The program's size depends on the number of classes, never on that of documents.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from tracksift.context import fresh_dir

PIECES = ArrayType(StructType([
    StructField("start", LongType()),
    StructField("length", LongType()),
    StructField("ids", ArrayType(IntegerType())),
]))
FOUND = StructType([StructField("pieces", PIECES), StructField("doc_tokens", LongType())])
# Marks that the tokenizer separates from a letter or digit before them.  Not the
# apostrophe, which may belong to the next letters.
MARKS = '.,;:!?"#$%&()*+-/=@[]^_`{}~\\'
# How byte-level tokenizers write bytes: visible Latin-1 characters as they are, the
# other bytes, in order, as the characters from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}
# Documents whose ids are held as Python objects at a time.
TEXTS_AT_ONCE = 500


class WordIds(dict):
    """Token ids of words as little-endian bytes, encoded on first use.  Marks at a
    word's end are looked up apart from it.  Beyond ``limit`` words the older half is
    forgotten."""

    def __init__(self, tokenizer: Tokenizer, limit: int = 400_000):
        super().__init__()
        self.tokenizer, self.model, self.limit = tokenizer, tokenizer.model, limit

    def encode(self, word: str) -> list[int]:
        """The tokenizer's ids.  A word of small letters is a unit that it would only
        pass on to its model."""
        if word.isalpha() and word == word.lower() and unicodedata.is_normalized("NFC", word):
            return [t.id for t in self.model.tokenize(word if word.isascii() else word.encode().decode("latin-1").translate(LETTERS))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def __missing__(self, word: str) -> bytes:
        bare = word.rstrip(MARKS)
        if len(bare) < len(word) and bare and bare[-1].isalnum():
            return self[bare] + self[word[len(bare):]]
        if len(self) >= self.limit:
            newer = list(self.items())[len(self) // 2:]
            self.clear()
            self.update(newer)
        self[word] = ids = np.array(self.encode(word), "<u4").tobytes()
        return ids


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """One table per Python worker, which later tasks go on using."""
    return WordIds(Tokenizer.from_str(definition))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> Column:
    """Struct column of ``docs.text``: the document's token ids, ended by ``end_id``,
    as pieces of at most ``capacity`` ids (all but the last are full), with
    ``doc_tokens``.  The tokenizer must be a byte-level one that lower cases,
    drops white space and keeps letters together, apart from digits and marks."""
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())
    last = np.array([end_id], "<u4").tobytes()

    def encode(text: str | None, ids_of: Callable[[str], bytes]) -> bytes:
        text = text or ""
        if "<|" not in text and "\u03a3" not in text:  # special tokens; a last sigma has a form of its own
            lower = text.lower()
            if unicodedata.is_normalized("NFC", lower):  # else marks could join small letters that have no such capital
                text = lower
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        return b"".join(map(ids_of, words)) + last

    def cut(texts: pa.Array, ids_of: Callable[[str], bytes]) -> pa.StructArray:
        """The texts' pieces, all in one buffer of ids."""
        found = [encode(text, ids_of) for text in texts.to_pylist()]
        total = np.array([len(ids) // 4 for ids in found], np.int64)
        n_pieces = -(-total // capacity)
        ends = np.append(0, np.cumsum(n_pieces))
        start = (np.arange(ends[-1]) - np.repeat(ends[:-1], n_pieces)) * capacity
        length = np.minimum(np.repeat(total, n_pieces) - start, capacity)
        ids = pa.Array.from_buffers(pa.int32(), int(total.sum()), [None, pa.py_buffer(b"".join(found))])
        ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()), ids)
        pieces = pa.StructArray.from_arrays([pa.array(start), pa.array(length), ids], ["start", "length", "ids"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces), pa.array(total)],
                                          ["pieces", "doc_tokens"])

    @F.arrow_udf(FOUND)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids_of = word_ids(definition.value).__getitem__
        for batch in batches:
            yield pa.concat_arrays([cut(batch.slice(at, TEXTS_AT_ONCE), ids_of) for at in range(0, len(batch) or 1, TEXTS_AT_ONCE)])

    return run.asNondeterministic()(F.col("text"))  # so that no later filter makes Spark compute it twice


@dataclass
class Patterns:
    """Row p: the pieces of each class in a sequence of pattern p, used ``uses[p]`` times.
    ``prices`` proves how few sequences could do: no sequence holds pieces worth more
    than 1, so all pieces' worth is the least possible number."""

    counts: np.ndarray
    uses: np.ndarray
    prices: np.ndarray


def knapsack(prices: np.ndarray, units: int) -> np.ndarray:
    """Pieces per class (class c takes c + 1 units) with the highest total price that
    fit into ``units``."""
    best, pick = np.zeros(units + 1), np.full(units + 1, -1)
    for room in range(1, units + 1):
        values = best[room - 1::-1][:len(prices)] + prices[:room]
        c = int(values.argmax())
        best[room], pick[room] = max((values[c], c), (best[room - 1], -1), key=lambda x: x[0])
    out, room = np.zeros(len(prices), np.int64), units
    while room > 0:
        if pick[room] < 0:
            room -= 1
        else:
            out[pick[room]] += 1
            room -= pick[room] + 1
    return out


def fill_patterns(demand: np.ndarray, most_rounds: int = 3000) -> Patterns:
    """Few patterns that together hold ``demand[c]`` pieces of c + 1 units, with as
    many units to a sequence as there are classes.

    The linear program is solved by column generation over its current basis; the
    solution is rounded down and the pieces left over, fewer than the basis holds,
    are packed largest first."""
    units = len(demand)
    used = np.flatnonzero(demand)
    need = demand[used].astype(float)
    if not len(used):
        return Patterns(np.zeros((0, units), np.int64), np.zeros(0, np.int64), np.zeros(units))
    basis = np.diag(units // (used + 1)).astype(float)  # column j: a sequence of class j alone
    inverse = np.linalg.inv(basis)
    level = inverse @ need
    for step in range(most_rounds):
        prices = np.zeros(units)
        prices[used] = inverse.sum(axis=0)
        column = knapsack(prices, units)[used].astype(float)
        if prices[used] @ column <= 1 + 1e-7:
            break
        change = inverse @ column
        ratio = np.where(change > 1e-9, level / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        basis[:, out] = column
        level = np.maximum(level - ratio[out] * change, 0)
        level[out] = ratio[out]
        inverse = np.linalg.inv(basis) if step % 50 == 49 else _pivot(inverse, change, out)
    uses = np.floor(level + 1e-6).astype(np.int64)
    counts = np.zeros((len(used), units), np.int64)
    counts[:, used] = np.rint(basis.T).astype(np.int64)
    rest = demand - uses @ counts
    more = _largest_first(rest)
    keep = uses > 0
    return Patterns(np.vstack([counts[keep], more]), np.concatenate([uses[keep], np.ones(len(more), np.int64)]), prices)


def _pivot(inverse: np.ndarray, change: np.ndarray, out: int) -> np.ndarray:
    row = inverse[out] / change[out]
    inverse = inverse - np.outer(change, row)
    inverse[out] = row
    return inverse


def _largest_first(rest: np.ndarray) -> np.ndarray:
    """Patterns used once each that hold ``rest``, filled from the largest class down."""
    rest, rows = rest.copy(), []
    while rest.any():
        row, room = np.zeros(len(rest), np.int64), len(rest)
        while room > 0 and len(fit := np.flatnonzero(rest[:room])):
            c = int(fit[-1])
            n = min(rest[c], room // (c + 1))
            row[c] += n
            rest[c] -= n
            room -= n * (c + 1)
        rows.append(row)
    return np.array(rows, np.int64).reshape(-1, len(rest))


class Deal:
    """Where the piece of a given rank within its class goes."""

    def __init__(self, patterns: Patterns):
        first = np.concatenate([[0], np.cumsum(patterns.uses)])[:-1]
        self.classes = []
        for c in range(patterns.counts.shape[1]):
            rows = np.flatnonzero(patterns.counts[:, c])
            each = patterns.counts[rows, c]
            upto = np.cumsum(each * patterns.uses[rows])
            self.classes.append((upto, upto - each * patterns.uses[rows], each, first[rows]))

    def sequence(self, size_class: np.ndarray, rank: np.ndarray) -> np.ndarray:
        out = np.zeros(len(rank), np.int64)
        for c in np.unique(size_class):
            upto, since, each, first = self.classes[c]
            mine = size_class == c
            p = np.searchsorted(upto, rank[mine], side="right")
            out[mine] = first[p] + (rank[mine] - since[p]) // each[p]
        return out


def pack(docs: DataFrame, tokenizer_file: str, *, capacity: int = 4096, end_id: int = 2, classes: int = 256,
         lanes: int = 256) -> DataFrame:
    """One row per piece: its token ids and the sequence of at most ``capacity`` tokens
    that they go to.

    Columns: ``doc_id``, ``start`` and ``length`` (in the document's ids, which end
    with ``end_id``), ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` (gapless
    from 0).  A sequence is the ``ids`` of its pieces, joined by ``offset``.
    Documents are cut only where they exceed a sequence.  A NULL or empty text is a
    piece with the end id alone; repeated rows are packed once each.

    Lengths are rounded up to ``capacity / classes`` tokens for the linear program,
    and pieces are ranked in ``lanes`` independent groups per class, so no class is
    ever sorted by one task.  Only lengths are sorted; the ids join their places last.
    """
    spark = docs.sparkSession
    found = docs.select("doc_id", token_pieces(docs, tokenizer_file, capacity, end_id).alias("found"))
    pieces = found.select("doc_id", "found.doc_tokens", F.explode("found.pieces").alias("piece")).select(
        "doc_id", "piece.*", "doc_tokens")
    pieces = pieces.withColumn("class", F.expr(f"int(ceil(length * {classes} / {capacity})) - 1"))
    pieces = pieces.withColumn("ids_hash", F.xxhash64("ids")).withColumn("piece_id", F.monotonically_increasing_id())
    pieces = pieces.withColumn("lane", F.pmod(F.xxhash64("doc_id", "start", "ids_hash"), F.lit(lanes)).cast("int"))
    path = fresh_dir(spark, "pieces")
    pieces.write.parquet(path)
    pieces = spark.read.parquet(path)

    sizes = np.zeros((classes, lanes), np.int64)
    for row in pieces.groupBy("class", "lane").count().collect():  # at most classes * lanes rows
        sizes[row["class"], row["lane"]] = row["count"]
    before = np.cumsum(sizes, axis=1) - sizes
    deal = spark.sparkContext.broadcast((before, Deal(fill_patterns(sizes.sum(axis=1)))))

    @F.pandas_udf("long")
    def sequence(size_class: pd.Series, lane: pd.Series, rank: pd.Series) -> pd.Series:
        before, dealt = deal.value
        c = size_class.to_numpy()
        return pd.Series(dealt.sequence(c, before[c, lane.to_numpy()] + rank.to_numpy()))

    in_lane = Window.partitionBy("class", "lane").orderBy("doc_id", "start", "ids_hash")
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "ids_hash")
    ranked = pieces.drop("ids", "doc_tokens").withColumn("rank", F.row_number().over(in_lane) - 1)
    placed = ranked.withColumn("sequence_id", sequence("class", "lane", "rank"))
    upto = F.sum("length").over(in_sequence.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = placed.select("piece_id", "sequence_id", (upto - F.col("length")).alias("offset"))
    return pieces.join(placed, "piece_id").select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
