import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tracksift.llm.lexical_search import build_index, search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def expected(docs, items, k):
    """Every document scored for every item."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(d, c) for d, c in counts if c]
    n_docs, total = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    queries, out = defaultdict(list), []
    for item_id, text in items:
        queries[item_id] += terms(text)
    for item_id, asked in queries.items():
        scored = []
        for doc_id, c in counts:
            m = 100 - 75 + 75 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in asked if c[t])
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0))
        out += [(item_id, r, d if known else None, -s) for r, (s, known, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


def corpus():
    rnd = random.Random(6)
    words = [f"w{int(rnd.paretovariate(0.7))}" for _ in range(4000)]
    texts = [" ".join(rnd.choices(words, k=rnd.choice([1, 3, 20, 21, 22, 90]))) for _ in range(500)]
    texts += ["the same text w1 W1 w2"] * 40 + [None, "", " ... ", "ÄÖ äö Straße-7", "w3 " * 60_000, "İ K w5", "a\x00b\x7fc"]
    docs = list(enumerate(texts)) + [(5, "w9 w9 repeated"), (5, "w9 w9 repeated"), (None, "w9 w8")]
    items = [(i, " ".join(rnd.choices(words, k=rnd.randrange(1, 12)))) for i in range(30)]
    items += [(40, None), (41, ""), (42, "nowhere"), (43, "W1, w1; w1 straße ÄÖ"), (None, "w9 w4"), (44, "w5 b"), (44, "w7")]
    return docs, items


@pytest.mark.parametrize("shard_words, block_terms, k", [(4_000_000, 1_000_000, 10), (700, 60, 3)])
def test_ranks_equal_those_of_all_documents(spark, shard_words, block_terms, k):
    docs, items = corpus()
    table = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, term string").repartition(3)
    queries = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, shard int")
    got = search(build_index(table, shard_words), queries, k, block_terms)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=repr) == expected(docs, items, k)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one text")], "doc_id long, text string")
    items = docs.toDF("item_id", "text")
    assert search(build_index(docs.limit(0)), items).count() == 0
    assert search(build_index(docs), items.limit(0)).count() == 0
