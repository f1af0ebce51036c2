import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tracksift.llm.prefix_trie import Parentheses, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def expected(rows, more=()):
    """Every prefix of every conversation, counted one by one."""
    talks = {c: [] for c in more}
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            talks.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(talks):
        path = tuple(t[2:] for t in sorted(talks[conv_id]))
        ends[path].append(conv_id)
        for d in range(len(path) + 1):
            members[path[:d]].append(conv_id)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        children[path[:-1]] += bool(path)
    for path, found in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(found) - 1) * len(path[-1][1].encode().split()) if path else 0
    return sorted(((found[0], len(p), members[p[:-1]][0] if p else None, len(found), children[p], leaves[p], saved[p],
                    hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p, found in members.items()), key=repr)


def talks():
    """Conversations made up for the test, with shared openings and odd turns."""
    rnd = random.Random(8)
    rows = []
    for c in range(400):
        for turn in range(rnd.randrange(1, 7)):
            rows.append((c, turn, rnd.choice(["user", "bot"]), rnd.choice(["hello", "how are  you today", "x y\tz"]), None))
    for c in range(5000, 30_000, 100):
        rows += [(c, 1, "user", "the same question", "clash"), (c, 2, "bot", "the same answer", "clash")]
    rows += [(401, t, "user", f"turn {t % 3}", None) for t in range(250)]
    rows += [(402, None, None, None, None), (402, 1, "", "", None), (403, 0, "", "", None), (404, 5, "a", "b" * 200_000, None)]
    rows += [(405, 1, "ab", "c", None), (406, 1, "a", "bc", None), (None, 1, "user", "nobody's", None), (-7, 1, "user", "hello", None)]
    return rows + [(407, 2, "user", "twice", None)] * 2


@pytest.mark.parametrize("shard_turns", [2_000_000, 40, 1])
def test_nodes_equal_those_counted_one_by_one(spark, shard_turns):
    rows, more = talks(), [1, 9000, 9001, -3]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c,) for c in [*more, None]], "conv_id long")
    got = sorted(map(tuple, prefix_trie(turns, ids, shard_turns).collect()), key=repr)
    assert got == expected(rows, more)


def test_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).count() == 0
    ids = spark.createDataFrame([(10,), (9,)], "conv_id long")
    assert [tuple(r) for r in prefix_trie(none, ids).collect()] == expected([], [9, 10])


def test_every_parenthesis_finds_its_partner():
    rnd = random.Random(9)
    for size in (1, 2, 3, 50, 700):
        steps, partner, stack, left = [], {}, [], size
        while left or stack:
            if left and (not stack or rnd.random() < 0.5):
                stack.append(len(steps))
                steps.append(1)
                left -= 1
            else:
                partner[stack.pop()] = len(steps)
                steps.append(-1)
        opened = np.array(sorted(partner))
        assert Parentheses(np.array(steps)).close(opened).tolist() == [partner[o] for o in opened.tolist()]
