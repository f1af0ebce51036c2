"""Exact near-duplicate groups: documents linked by the Jaccard similarity of their
word shingles, found with a token-group matrix.

1.  Two linked documents must share several of their smallest shingle hashes.  Every
    document sends these hashes, packed by hash range, to where they are counted;
    documents that share too few of them with any other are done.
2.  For the rest, all shingles are counted.  What a document shares at all bounds the
    size of its partners, which rules out most edited copies of a common text.
3.  Each document is compared with the one that leads most of its shingles: the
    holder with the most common shingles.  That joins near-copies into groups without
    comparing them with each other.
4.  A matrix of shingles by groups (each group's union) bounds how much a document
    can share with another group.  Only groups that reach the bound are opened, and
    only members that hold one of the document's rarest shingles there are compared.

All of this works on hashes of 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tracksift.context import broadcast_if_small, cut_lineage, fresh_dir
from tracksift.llm.columns import text_column
from tracksift.llm.components import components
from tracksift.llm.rolling import RollingHash, mixed

IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Documents, and packed shingles by range of their hash.
PACKED = "part int, doc_id long, version int, set long, size int, shingles binary, sets binary"
#: Documents, and how many shingles of a hash range a set shares with others.
COUNTED = "doc_id long, version int, set long, size int, shared long"
#: Documents whose shingles a task holds at a time, and bytes of text per hash range.
TEXTS_AT_ONCE = 2500
RANGE_BYTES = 16 << 20
SHINGLES = StructType([StructField("shingles", ArrayType(LongType()))])


class Shingles:
    """Sorted hashes of a text's distinct runs of ``words`` words."""

    def __init__(self, words: int):
        self.words, self.hash = words, RollingHash()

    def of(self, text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate([[True], IS_SPACE[data], [True]])))
        words = self.hash.spans(data, edges[::2], edges[1::2])
        n = min(self.words, len(words))
        if not n:
            return words
        runs = words[:len(words) - n + 1]
        for k in range(1, n):
            runs = mixed(runs * np.uint64(0x9E3779B97F4A7C15) + words[k:len(words) - n + 1 + k])
        return np.unique(runs)


class Bounds:
    """What linked documents must have in common for the threshold ``percent``.  All
    but ``prefix`` is SQL on numbers of shingles."""

    def __init__(self, percent: int):
        self.percent = percent

    def prefix(self, size: int) -> int:
        """How many of a document's first shingles are looked at, in the order of their
        hashes: a linked pair has at least ``spare(smaller size)`` in common there."""
        return size - -(-self.percent * size // 100) + max(size // 4, 1)

    def spare(self, size: str) -> str:
        return f"greatest(({size}) div 4, 1)"

    def smallest_partner(self, size: str) -> str:
        """Also the least number of shingles shared with any partner."""
        return f"(({size}) * {self.percent} + 99) div 100"

    def largest_partner(self, size: str, shared: str) -> str:
        """For a document that shares no more than ``shared`` shingles."""
        return f"({shared} * {100 + self.percent} div {self.percent} - {size})"

    def overlap(self, size: str, partner: str) -> str:
        """Shingles that a linked pair has in common."""
        return f"({self.percent} * ({size} + {partner}) + {99 + self.percent}) div {100 + self.percent}"


def pack_shingles(words: int, bounds: Bounds, parts: int):
    """Function from documents to PACKED rows: one per document, and per batch and
    hash range one with the first shingles of all its distinct sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            sets, sizes, first = [], [], {}
            for text in batch.column(1):
                found = shingles.of(text.as_py())
                # The sum of mixed hashes names the set; 0 is the empty one.
                name = int(mixed(found + np.uint64(len(found))).sum().view(np.int64)) if len(found) else 0
                sets.append(name)
                sizes.append(len(found))
                if len(found):
                    first.setdefault(name, found[:bounds.prefix(len(found))])
            n = batch.num_rows
            yield _rows(PACKED_TYPES, [np.arange(n) % parts, batch.column(0), batch.column(2), sets, sizes, None, None], n)
            if not first:
                continue
            hashes = np.concatenate(list(first.values()))
            owners = np.repeat(np.array(list(first), np.int64), [len(f) for f in first.values()])
            # Small hashes are common in prefixes, so ranges follow other bits.
            part = (mixed(hashes) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            hashes, owners = hashes[order], owners[order]
            used, starts = np.unique(part[order], return_index=True)
            cut = list(zip(starts, [*starts[1:], len(order)]))
            yield _rows(PACKED_TYPES, [used, None, None, None, None, [hashes[a:b].tobytes() for a, b in cut],
                                       [owners[a:b].tobytes() for a, b in cut]], len(used))
    return run


PACKED_TYPES = {"part": pa.int32(), "doc_id": pa.int64(), "version": pa.int32(), "set": pa.int64(),
                "size": pa.int32(), "shingles": pa.binary(), "sets": pa.binary()}
COUNTED_TYPES = {"doc_id": pa.int64(), "version": pa.int32(), "set": pa.int64(), "size": pa.int32(), "shared": pa.int64()}


def _rows(types: dict[str, pa.DataType], columns: list, n: int) -> pa.RecordBatch:
    arrays = [pa.nulls(n, kind) if c is None else c.cast(kind) if isinstance(c, pa.Array) else pa.array(c, kind)
              for c, kind in zip(columns, types.values())]
    return pa.RecordBatch.from_arrays(arrays, list(types))


def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From PACKED rows sorted by part to COUNTED rows: documents as they are, and for
    each set the number of its shingles in the part that another set has too."""
    def shared(packed: list[tuple[pa.Buffer, pa.Buffer]]) -> pa.RecordBatch:
        hashes = np.concatenate([np.frombuffer(h, np.int64) for h, _ in packed])
        order = np.argsort(hashes)
        hashes = hashes[order]
        # Most hashes occur once; only the others are looked at with their sets.
        again = hashes[1:] == hashes[:-1]
        again = np.append(again, False) | np.append(False, again)
        hashes, order = hashes[again], order[again]
        sets = np.concatenate([np.frombuffer(s, np.int64) for _, s in packed])[order]
        order = np.lexsort((sets, hashes))
        hashes, sets = hashes[order], sets[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (sets[1:] != sets[:-1])
        hashes, sets = hashes[new], sets[new]
        _, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
        holders, counts = np.unique(sets[times[place] > 1], return_counts=True)
        return _rows(COUNTED_TYPES, [None, None, holders, None, counts], len(holders))

    packed, last = [], None
    for batch in batches:
        known = batch.filter(pc.is_null(batch.column(5)))
        yield _rows(COUNTED_TYPES, [*known.columns[1:5], None], known.num_rows)
        for part, hashes, sets in zip(batch.column(0).to_pylist(), batch.column(5), batch.column(6)):
            if part != last and packed:
                yield shared(packed)
                packed = []
            last = part
            if hashes.is_valid:
                packed.append((hashes.as_buffer(), sets.as_buffer()))
    if packed:
        yield shared(packed)


def all_shingles(text: Column, words: int) -> Column:
    """The hashes of a text's shingles as an array."""
    def start():
        shingles = Shingles(words)
        return lambda text: (shingles.of(text).view(np.int64),)

    return text_column(text, SHINGLES, start)["shingles"]


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read again."""
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 75) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest doc_id reachable over links, itself included.

    Two documents are linked when their sets of shingles (``words`` words, A-Z
    lowered; all words of a shorter text) have a Jaccard similarity of ``percent`` /
    100 or more.  NULL and blank texts have no shingles and no links.  Equal sets are
    linked whatever their ids; a NULL id is only reported for documents linked with
    no other id.
    """
    return linked_groups(docs, words, percent).drop("version")


def shingle_table(texts: DataFrame, likely: DataFrame, words: int, bounds: Bounds) -> DataFrame:
    """The shingles that sets of ``likely`` share, without sets that share too few to
    have a partner.  Next to ``set``, ``size`` and ``shingle`` are the number of the
    shingle's holders (``times``), the number of the set's rows (``shared``), its
    largest possible partner (``most``) and the row's place from the rarest (``place``)."""
    wanted, _ = broadcast_if_small(likely)
    found = texts.select(F.struct("doc_id", "version").alias("doc"), "text").join(wanted, "doc")
    found = found.select("set", "size", all_shingles(F.col("text"), words).alias("shingles"))
    rows = stored(found.groupBy("set", "size").agg(F.first("shingles").alias("shingles")), "shingles").select(
        "set", "size", F.explode("shingles").alias("shingle"))
    holders = rows.groupBy("shingle").agg(F.count("*").alias("times"), F.min("size").alias("least")).where("times > 1")
    rows = stored(rows.join(holders, "shingle"), "shared")
    most = bounds.largest_partner("size", "shared")
    limits = rows.groupBy("set", "size").agg(F.count("*").alias("shared")).selectExpr("set", f"{most} AS most")
    rows = rows.join(limits, "set").where("least <= most").drop("least", "most")
    in_set = Window.partitionBy("set")
    rows = rows.withColumn("shared", F.count("*").over(in_set)).where(f"shared >= {bounds.smallest_partner('size')}")
    rows = rows.withColumn("place", F.row_number().over(in_set.orderBy("times", "shingle")))
    return stored(rows.withColumn("most", F.expr(most)), "matrix")


def linked(pairs: DataFrame, matrix: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct pairs (a, b) of sets that are similar."""
    first = matrix.select(F.col("set").alias("a"), F.col("size").alias("size_a"), "shingle")
    second = matrix.select(F.col("set").alias("b"), F.col("size").alias("size_b"), "shingle")
    common = pairs.join(first, "a").join(second, ["b", "shingle"]).groupBy("a", "b", "size_a", "size_b").count()
    return cut_lineage(common.where(f"100 * count >= {percent} * (size_a + size_b - count)").select("a", "b"))


def leading_links(matrix: DataFrame, percent: int) -> DataFrame:
    """Links of sets with the set that leads most of their shingles."""
    central = matrix.groupBy("set").agg(F.sum("times").alias("weight"))
    leaders = matrix.join(central, "set").groupBy("shingle").agg(F.max(F.struct("weight", "set")).alias("leader"))
    led = matrix.join(leaders, "shingle").select(F.col("set").alias("a"), F.col("leader.set").alias("b")).where("a <> b")
    pairs = led.groupBy("a", "b").count().groupBy("a").agg(F.max(F.struct("count", "b")).alias("best"))
    return linked(pairs.select("a", "best.b"), matrix, percent)


def links_between_groups(matrix: DataFrame, links: DataFrame, bounds: Bounds) -> DataFrame:
    """All other links between different groups of ``links``.  Members of the smaller
    group are held against the larger one."""
    groups, _ = broadcast_if_small(components(links).toDF("set", "group"))
    members = matrix.select("set").distinct().join(groups, "set", "left").withColumn("group", F.coalesce("group", "set"))
    counted = members.join(members.groupBy("group").agg(F.count("*").alias("members")), "group")
    matrix = stored(matrix.join(counted, "set"), "groups")
    # From a shingle on, a set shares at most ``left`` with anyone.
    matrix = matrix.withColumn("left", F.expr("shared - place + 1"))
    unions = stored(matrix.groupBy("shingle", F.col("group").alias("other"), F.col("members").alias("other_members")).agg(
        F.min("size").alias("least"), F.max("most").alias("reach"), F.max("left").alias("room"), F.count("*").alias("held")), "unions")

    fits = "least <= most AND reach >= size"
    needed = bounds.smallest_partner("size")
    # The rarest shingle that a linked pair has in common leaves both enough others.
    # How many depends on the size of the partner, so of the many copies of one text
    # only those meet that have the same unusual shingles.
    smallest = matrix.groupBy("shingle").agg(F.min("size").alias("lowest"))
    enough = bounds.overlap("size", f"greatest({{0}}, {needed})")
    rare = matrix.join(smallest, "shingle").where(f"left >= {enough.format('lowest')}").drop("lowest")
    asked = rare.join(unions, "shingle").where(
        f"(members, group) < (other_members, other) AND {fits} AND least(left, room) >= {enough.format('least')}")
    asked = asked.select("set", "other").distinct()
    met = asked.join(matrix.select("set", "size", "most", "shingle"), "set").join(unions, ["shingle", "other"]).where(fits)
    pair = Window.partitionBy("set", "other")
    met = met.withColumn("common", F.count("*").over(pair)).withColumn("lowest", F.min("least").over(pair))
    needed = f"greatest({needed}, {bounds.overlap('size', 'lowest')})"
    met = met.where(f"common >= {needed}").withColumn("place", F.row_number().over(pair.orderBy("held", "shingle")))
    opened = met.withColumn("left", F.expr("common - place + 1")).where(f"left >= {needed}").select(
        F.col("set").alias("a"), "size", "most", "left", "shingle", "other")
    held = matrix.select(F.col("group").alias("other"), "shingle", F.col("set").alias("b"),
                         F.col("size").alias("least"), F.col("most").alias("reach"))
    # Now that the partner's own size is known, fewer shingles are left to make a link.
    pairs = opened.join(held, ["other", "shingle"]).where(f"{fits} AND left >= {bounds.overlap('size', 'least')}")
    pairs = pairs.select("a", "b").distinct()
    return linked(pairs, matrix, bounds.percent)


def linked_groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """As ``near_duplicates``, with the hash of the text as ``version``."""
    bounds = Bounds(percent)
    parts = max((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES, 8)
    # The text's hash tells documents apart that share an id.
    texts = docs.select("doc_id", "text", F.hash("text").alias("version"))
    packed = texts.mapInArrow(pack_shingles(words, bounds, parts), PACKED)
    table = stored(packed.repartition("part").sortWithinPartitions("part").mapInArrow(count_shingles, COUNTED), "counted")
    known = table.where("shared IS NULL").select("doc_id", "version", "set", "size")
    sets = known.where("size > 0").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.max(F.struct("doc_id", "version")).alias("doc"))
    likely = table.where("shared IS NOT NULL").groupBy("set").agg(F.sum("shared").alias("shared")).join(sets, "set")
    likely = likely.where(f"shared >= {bounds.spare(bounds.smallest_partner('size'))}").select("set", "size", "doc")
    matrix = shingle_table(texts, likely, words, bounds)
    links = leading_links(matrix, percent)
    links = links.union(links_between_groups(matrix, links, bounds))

    group = components(links).withColumnRenamed("node", "set")
    by_set = sets.join(group, "set", "left").select("set", "doc_id", F.coalesce("component", "set").alias("component"))
    smallest = by_set.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = by_set.join(smallest, "component").select("set", "component_id")
    return known.join(named, "set", "left").select(
        "doc_id", "version", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each linked group left, that with the smallest
    doc_id.  Rows that repeat both its id and its text stay as well."""
    copies = linked_groups(docs, words, percent).where("NOT doc_id <=> component_id")
    copies, _ = broadcast_if_small(copies.select(F.struct("doc_id", "version").alias("_doc")).distinct())
    key = F.struct("doc_id", F.hash("text").alias("version"))
    return docs.withColumn("_doc", key).join(copies, "_doc", "left_anti").select(docs.columns)
