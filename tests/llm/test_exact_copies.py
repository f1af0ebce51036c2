import hashlib
import random
from collections import defaultdict

import pytest

from tracksift.llm.exact_copies import Trie, exact_copies, gathered

SCHEMA = "doc_id long, text string, keep_id string"


def expected(rows, largest):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[text or ""].append(doc_id)
    out = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        owner = (max if largest else min)(known) if known else None
        left = 1
        for i in ids:
            kept = left > 0 and i == owner
            left -= kept
            out.append((i, owner, len(ids), kept, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=repr)


def odd_rows():
    rnd = random.Random(4)
    texts = ["", None, "a", "ab", "abc", "äb", "ä", "x" * 300_000, "x" * 300_000 + "y", "\x00", "\x00\x00"]
    texts += ["".join(rnd.choice("ab") for _ in range(rnd.randrange(8))) for _ in range(150)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(i, "hot", None) for i in range(1000, 1400)]
    return rows + [(7, "x" * 300_000, None), (3, "ab", None), (None, "ab", None), (None, "nobody", None), (None, "nobody", None)]


@pytest.mark.parametrize("largest", [False, True])
@pytest.mark.parametrize("trie_bytes", [64 << 20, 40])
def test_groups_equal_those_by_plain_comparison(spark, largest, trie_bytes):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = exact_copies(docs, largest, trie_bytes)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.collect()), key=repr) == expected(rows, largest)


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sorted_texts_come_once_however_small_the_trie():
    rnd = random.Random(5)
    texts = sorted(bytes(rnd.choice(b"abc") for _ in range(rnd.randrange(12))) for _ in range(3000))
    found = list(gathered(((t, i) for i, t in enumerate(texts)), 30))
    assert sorted(t for t, _ in found) == sorted(set(texts))
    assert sum(len(v) for _, v in found) == len(texts)


def test_a_drained_trie_is_empty():
    trie = Trie()
    for text in (b"", b"tea", b"team", b"ten", b"i"):
        trie.insert(text, text)
    assert trie.size == len(b"te" b"a" b"m" b"n" b"i")
    assert sorted(t for t, _ in trie.drain(trie.root)) == [b"", b"i", b"tea", b"team", b"ten"]
    assert trie.size == 0
