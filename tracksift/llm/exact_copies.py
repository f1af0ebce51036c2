"""Exact copies, found by inserting whole texts into compressed radix tries.

A task first inserts its own documents, so that however many copies a text has, only
one of them per task is shuffled.  The distinct texts then meet by length and content
hash, and a second trie in each of these partitions settles who owns a text.  Texts
are compared byte by byte; hashes only say where they meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksift.context import fresh_dir

LOCAL = "text binary, ids array<long>, part long"
OWNERS = "part long, keep_id long, group_size long, owns boolean"


class Node:
    """The bytes on the way from its parent, and what was inserted exactly here."""

    __slots__ = ("label", "children", "found")

    def __init__(self, label: bytes):
        self.label, self.children, self.found = label, {}, []


def shared(a: bytes, b: bytes, at: int) -> int:
    """How many leading bytes ``a`` has in common with ``b`` from ``at`` on."""
    low, high = 0, min(len(a), len(b) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[at + low:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """A Patricia trie of byte strings.  ``size`` is the number of bytes in its labels."""

    def __init__(self):
        self.root, self.size = Node(b""), 0

    def insert(self, text: bytes, value: object) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.size += len(text) - at
                at = len(text)
            elif text.startswith(child.label, at):
                at += len(child.label)
            else:
                same = shared(child.label, text, at)
                fork = node.children[text[at]] = Node(child.label[:same])
                child.label = child.label[same:]
                fork.children[child.label[0]] = child
                child, at = fork, at + same
            node = child
        node.found.append(value)

    def drain(self, node: Node, above: bytes = b"") -> Iterator[tuple[bytes, list]]:
        """Every text below ``node`` with its values; they leave the trie."""
        stack = [(node, above)]
        while stack:
            node, above = stack.pop()
            text = above + node.label
            self.size -= len(node.label)
            if node.found:
                yield text, node.found
            stack.extend((child, text) for child in node.children.values())
            node.children, node.found = {}, []

    def spill(self, text: bytes) -> Iterator[tuple[bytes, list]]:
        """Drain all subtrees beside the way to ``text``, which was inserted before."""
        node, at = self.root, 0
        while at < len(text):
            way = node.children[text[at]]
            beside = [child for child in node.children.values() if child is not way]
            node.children = {text[at]: way}
            for child in beside:
                yield from self.drain(child, text[:at])
            node, at = way, at + len(way.label)


def gathered(rows: Iterator[tuple[bytes, object]], limit: int) -> Iterator[tuple[bytes, list]]:
    """Distinct texts with the values of their rows.  A trie of more than ``limit``
    bytes gives up its subtrees beside the latest text: a text may then come twice,
    but not if the rows are sorted by text."""
    trie = Trie()
    for text, value in rows:
        trie.insert(text, value)
        if trie.size > limit:
            yield from trie.spill(text)
    yield from trie.drain(trie.root)


def rank(doc_id: int | None, largest: bool) -> tuple:
    """Sorts the identifier that keeps a text first, NULL last."""
    return doc_id is None, 0 if doc_id is None else -doc_id if largest else doc_id


def exact_copies(docs: DataFrame, keep_largest: bool = False, trie_bytes: int = 64 << 20) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): the text's owner ``keep_id``,
    ``group_size`` rows with the same text, whether this row is ``kept``, and the
    text's ``text_sha256`` in hexadecimal.

    The owner is the smallest doc_id of a text, or the largest if ``keep_largest``.  A
    NULL text counts as empty.  A NULL doc_id owns a text only if all its rows have
    none.  Of rows that repeat both doc_id and text, one is kept.  Other columns are
    not read; an empty table gives an empty result.

    A task holds ``trie_bytes`` of distinct texts, one batch of rows and the
    identifiers of its own rows.
    """
    spark = docs.sparkSession

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 36
        rows = ((text, doc_id) for b in batches for doc_id, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        texts, ids, size = [], [], 0
        for text, found in gathered(rows, trie_bytes):
            texts.append(text)
            ids.append(sorted(found, key=lambda i: rank(i, keep_largest)))
            size += len(text) + 8 * len(found)
            if size > 8 << 20:
                yield batch(texts, ids, part)
                part, texts, ids, size = part + len(texts), [], [], 0
        yield batch(texts, ids, part)

    def batch(texts: list, ids: list, part: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), pa.array(ids, pa.list_(pa.int64())),
                                           pa.array(range(part, part + len(texts)), pa.int64())], ["text", "ids", "part"])

    def owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((row[0], row[1:]) for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        out = []
        for _, parts in gathered(rows, trie_bytes):
            parts.sort(key=lambda p: (*rank(p[1], keep_largest), p[0]))
            total = sum(n for _, _, n in parts)
            out += [(part, parts[0][1], total, k == 0) for k, (part, _, _) in enumerate(parts)]
            if len(out) > 50_000:
                yield answer(out)
                out = []
        yield answer(out)

    def answer(rows: list) -> pa.RecordBatch:
        kinds = [("part", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64()), ("owns", pa.bool_())]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, kinds)], [name for name, _ in kinds])

    path = fresh_dir(spark, "distinct-texts")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts.mapInArrow(local, LOCAL).withColumn("text_sha256", F.sha2("text", 256)).write.option("compression", "zstd").parquet(path)
    parts = spark.read.parquet(path)
    meeting = parts.select("text", "part", F.get("ids", F.lit(0)).alias("best"), F.size("ids").cast("long").alias("n"))
    meeting = meeting.repartition(F.length("text"), F.xxhash64("text")).sortWithinPartitions("text")
    found = parts.select("part", "ids", "text_sha256").join(meeting.mapInArrow(owners, OWNERS), "part")
    return found.select("*", F.posexplode("ids").alias("place", "doc_id")).select(
        "doc_id", "keep_id", "group_size", (F.col("owns") & (F.col("place") == 0)).alias("kept"), "text_sha256")
