"""The trie of all conversations' turns: which openings are shared, and what a cache of
shared prefixes saves.

Conversations are sorted by their turns and cut into shards.  A shard's trie is a
sequence of balanced parentheses, one pair per node in depth-first order: the
parenthesis that closes a node delimits its subtree, the pairs ``()`` within are its
leaves, and differences of running sums give its totals.  Only the nodes on a shard's
first and last path can also occur in other shards; these spines are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksift.context import fresh_dir

KEY_BYTES = 16
SHARD_TURNS = 2_000_000
# Conversations of one path whose ids lie in one range of this length travel as one row.
ID_RANGE = 4096

# ``key`` names a node on a spine, ``above`` the spine node over any node; other nodes
# have the smallest member of their parent instead.
NODES = ("key binary, above binary, parent_conv_id long, conv_id long, depth int, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, n_words long, ends_sha256 string")


class Parentheses:
    """Balanced parentheses (1 opens, -1 closes) under a tree of least excesses."""

    def __init__(self, steps: np.ndarray):
        self.excess = np.cumsum(steps)
        self.lows = [self.excess]
        while len(self.lows[-1]) > 1:
            low = self.lows[-1]
            self.lows.append(np.minimum.reduceat(low, np.arange(0, len(low), 2)))

    def close(self, opened: np.ndarray) -> np.ndarray:
        """The place that closes each of the ``opened`` ones: the next smaller excess.
        Climbs to the first block that holds it, then descends in that block."""
        target, at = self.excess[opened], opened + 1
        level = np.zeros(len(at), np.int64)
        open_ = np.arange(len(at))
        for k, low in enumerate(self.lows):
            right = at[open_] & 1
            hit = (right == 1) & (low[np.minimum(at[open_], len(low) - 1)] < target[open_])
            level[open_[hit]] = k
            right, open_ = right[~hit], open_[~hit]
            at[open_] = (at[open_] + right) >> 1
        for k in range(len(self.lows) - 1, 0, -1):
            inside = np.flatnonzero(level == k)
            left = 2 * at[inside]
            at[inside] = left + (self.lows[k - 1][left] >= target[inside])
            level[inside] = k - 1
        return at


def prefixes(path: bytes) -> list[bytes]:
    """A key for every prefix of a path, the empty one first."""
    state, keys = hashlib.blake2b(digest_size=KEY_BYTES), []
    for at in range(0, len(path) + 1, KEY_BYTES):
        keys.append(state.copy().digest())
        state.update(path[at:at + KEY_BYTES])
    return keys


def shard_nodes(paths: list[bytes], words: np.ndarray, n: np.ndarray, least: np.ndarray, ends: list[str]) -> pa.RecordBatch:
    """All nodes of the sorted, distinct ``paths``, each a string of turn keys.
    ``words`` runs over all turns; ``n``, ``least`` and ``ends`` are the number, smallest
    id and digest of the conversations that consist of exactly one path.

    The totals of spine nodes leave out what the spine itself adds."""
    length = np.array([len(p) // KEY_BYTES for p in paths])
    keys = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, KEY_BYTES // 8)
    first = np.cumsum(length) - length
    row = np.repeat(np.arange(len(paths)), length)
    place = np.arange(len(row)) - first[row]
    again = (row > 0) & (place < length[row - 1])
    again[again] = (keys[again] == keys[first[row[again] - 1] + place[again]]).all(axis=1)
    common = length.copy()
    np.minimum.at(common, row[~again], place[~again])
    new = place >= common[row]

    opens = length - common
    closes = np.append(0, length[:-1] - common[1:])
    steps = np.repeat(np.tile([-1, 1], len(paths)), np.stack([closes, opens], 1).ravel())
    trie = Parentheses(np.concatenate([[1], steps, np.full(length[-1] + 1, -1)]))
    start = np.flatnonzero(np.diff(trie.excess, prepend=0) == 1)
    close = trie.close(start)
    after = np.arange(len(start)) + (close - start + 1) // 2
    depth = trie.excess[start] - 1

    def below(values: np.ndarray) -> np.ndarray:
        """Sum over each node's subtree."""
        total = np.append(0, np.cumsum(values))
        return total[after] - total[:-1]

    # The parent is the last node before at the depth above.
    order = np.sort(depth * len(start) + np.arange(len(start)))
    parent = order[np.searchsorted(order, (depth - 1) * len(start) + np.arange(len(start))) - 1] % len(start)
    parent[0] = -1
    end = np.cumsum(opens)
    members, smallest = np.zeros(len(start), np.int64), np.full(len(start), np.iinfo(np.int64).max)
    members[end], smallest[end] = n, least
    members = below(members)
    by_depth = np.argsort(-depth, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1)[:-1]:
        np.minimum.at(smallest, parent[level], smallest[level])

    names = dict(enumerate(prefixes(paths[0])))
    node = end[-1]
    for name in reversed(prefixes(paths[-1])):
        names[int(node)] = name
        node = parent[node]
    spine = np.zeros(len(start), bool)
    spine[list(names)] = True
    n_words = np.append(0, words[new])
    leaves = below((close == start + 1) & ~spine)
    saved = below(np.where(spine, 0, (members - 1) * n_words))
    children = np.bincount(parent[1:][~spine[1:]], minlength=len(start))
    digests = [None] * len(start)
    for at, digest in zip(end.tolist(), ends):
        digests[at] = digest
    hung = spine[parent]
    hung[0] = True
    return pa.RecordBatch.from_arrays([
        pa.array([names.get(v) for v in range(len(start))], pa.binary()),
        pa.array([names.get(p) for p in parent.tolist()], pa.binary()),
        pa.array(smallest[parent], mask=hung), pa.array(smallest), pa.array(depth, pa.int32()), pa.array(members),
        pa.array(children, pa.int64()), pa.array(leaves, pa.int64()), pa.array(saved, pa.int64()),
        pa.array(n_words, pa.int64()), pa.array(digests, pa.string())],
        [field.split()[0] for field in NODES.split(", ")])


def shards(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Tries of consecutive rows (path, ids, n, least), sorted by path and ids."""
    paths, words, n, least, ends, turns = [], [], [], [], [], 0
    for batch in batches:
        lists = batch.column(0)
        keys = lists.values.field(0).to_pylist()
        counts, bounds = lists.values.field(1).to_numpy(), lists.offsets.to_pylist()
        for k, (ids, many, smallest) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
            a, b = bounds[k], bounds[k + 1]
            path = b"".join(keys[a:b])
            if paths and path == paths[-1]:
                n[-1] += many
                least[-1] = min(least[-1], smallest)
                ends[-1].update(b"," + ids.encode())
                continue
            if turns >= limit:
                yield shard_nodes(paths, np.concatenate(words), np.array(n), np.array(least), [e.hexdigest() for e in ends])
                paths, words, n, least, ends, turns = [], [], [], [], [], 0
            paths.append(path)
            words.append(counts[a:b])
            n.append(many)
            least.append(smallest)
            ends.append(hashlib.sha256(ids.encode()))
            turns += b - a
    if paths:
        yield shard_nodes(paths, np.concatenate(words), np.array(n), np.array(least), [e.hexdigest() for e in ends])


def merge_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the spine nodes, once the parts of each are added up: add to every node
    what the spine nodes in its subtree save and how many of them are leaves."""
    nodes = [row for batch in batches for row in batch.to_pylist()]
    by_key = {v["key"]: v for v in nodes}
    for v in nodes:
        v["leaves"] = v["saved"] = 0
        if v["above"] is not None:
            by_key[v["above"]]["n_children"] += 1
    for v in sorted(nodes, key=lambda v: -v["depth"]):
        v["leaves"] += v["n_children"] == 0
        v["saved"] += (v["n_convs"] - 1) * v["n_words"]
        v["n_leaves"] += v["leaves"]
        v["saved_tokens"] += v["saved"]
        if v["above"] is not None:
            parent = by_key[v["above"]]
            parent["leaves"] += v["leaves"]
            parent["saved"] += v["saved"]
            v["parent_conv_id"] = parent["conv_id"]
    if nodes:
        yield pa.RecordBatch.from_pylist(nodes, node_schema())


def node_schema() -> pa.Schema:
    kinds = {"binary": pa.binary(), "long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in NODES.split(", "))])


def turn_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each turn's role and text, and the text's number of words."""
    for batch in batches:
        keys, words = [], []
        for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            role, text = role or b"", text or b""
            keys.append(hashlib.blake2b(b"%d:" % len(role) + role + text, digest_size=KEY_BYTES).digest())
            words.append(len(text.split()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(keys, pa.binary()), pa.array(words, pa.int64())],
                                         ["conv_id", "turn", "key", "words"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one (the root) included.

    ``turns`` has ``conv_id``, ``turn`` (their order, NULL first), ``role`` and ``text``;
    a NULL role or text counts as empty.  Turns of one number come in an order fixed by
    their content.  ``conversations`` may add ids that have no turns.  Rows without a
    conv_id belong to no conversation.  Other columns are not read.  Without any
    conversation there is no node.

    ``conv_id`` is the node's smallest member and ``parent_conv_id`` its parent's;
    ``n_convs`` counts members, ``n_children`` the nodes one turn longer, ``n_leaves``
    the childless nodes of its subtree.  ``saved_tokens`` are the words that need not
    be read again if every turn of the subtree is kept after its first use.
    ``ends_sha256`` digests the members that end here, in numeric order.

    A conversation's turns travel together, as 24 bytes each, never their texts.  A task
    holds one shard: ``shard_turns`` turns, or one longer conversation.  The spines of
    all shards meet in one task; they grow with the number of shards, not of rows.
    """
    spark = turns.sparkSession
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.col("role").cast("binary"), F.col("text").cast("binary")).where("conv_id is not null")
    keyed = rows.mapInArrow(turn_keys, "conv_id long, turn long, key binary, words long").select(
        "conv_id", F.struct("turn", "key", "words").alias("step"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null")
        keyed = keyed.unionByName(ids, allowMissingColumns=True)
    paths = keyed.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps")).select(
        "conv_id", F.transform("steps", lambda s: F.struct(s["key"], s["words"])).alias("path"))
    together = paths.groupBy("path", F.expr(f"conv_id div {ID_RANGE}").alias("part")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids"))
    together = together.repartitionByRange("path").sortWithinPartitions("path", "part").select(
        "path", F.array_join(F.col("ids").cast("array<string>"), ","), F.size("ids").cast("long"), F.get("ids", F.lit(0)))
    folder = fresh_dir(spark, "prefix-trie")
    together.mapInArrow(lambda batches: shards(batches, shard_turns), NODES).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    parts = nodes.where("key is not null").groupBy("key").agg(
        F.min("above").alias("above"), F.lit(None).cast("long").alias("parent_conv_id"), F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.min("n_words").alias("n_words"), F.min("ends_sha256").alias("ends_sha256"))
    parts.repartition(1).mapInArrow(merge_spines, NODES).write.parquet(f"{folder}/spines")
    spines = spark.read.parquet(f"{folder}/spines")
    over = spines.select(F.col("key").alias("above"), F.col("conv_id").alias("spine_conv_id"))
    inner = nodes.where("key is null").join(over, "above", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "spine_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")]
    return inner.select(columns).union(spines.select(columns)).withColumn("depth", F.col("depth").cast("long"))
