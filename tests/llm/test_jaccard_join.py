import random
import tracemalloc

import numpy as np
import pytest
from support import odd_dir, sf_dir

from tracksift.llm import jaccard_join
from tracksift.llm.components import components
from tracksift.llm.jaccard_join import drop_near_duplicates, near_duplicates
from tracksift.llm.jobs import near_duplicates_job


def by_all_pairs(rows, percent=75, n_words=5):
    """Components by comparing every pair of shingle sets that share a shingle."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        n = min(n_words, len(words))
        sets.append(frozenset(tuple(words[i:i + n]) for i in range(len(words) - n + 1)) if n else frozenset())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    holders = {}
    for i, s in enumerate(sets):
        near = {}
        for shingle in s:
            for j in holders.setdefault(shingle, []):
                near[j] = near.get(j, 0) + 1
            holders[shingle].append(i)
        for j, common in near.items():
            if 100 * common >= percent * (len(s) + len(sets[j]) - common):
                group[root(i)] = root(j)
    smallest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            smallest[root(i)] = min(doc_id, smallest.get(root(i), doc_id))
    return [(r[0], len(s), smallest.get(root(i))) for i, (r, s) in enumerate(zip(rows, sets))]


@pytest.mark.parametrize("folder", ["0.01", "odd"])
def test_job_matches_all_pairs(spark, folder):
    d = odd_dir() if folder == "odd" else sf_dir(folder)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{d}/documents.parquet").collect()]
    got = [tuple(r) for r in near_duplicates_job(spark, d).collect()]
    assert sorted(got, key=str) == sorted(by_all_pairs(rows), key=str)
    assert len({r[2] for r in got}) < len(got)


def made_up(seed):
    """Chains and families of edited texts around the threshold, and odd rows."""
    rnd = random.Random(seed)
    rows = [(None, None), (1, ""), (2, " \t"), (3, "One two"), (4, "one  TWO"), (4, "three"), (None, "three"), (5, "one two x")]
    for family in range(12):
        vocabulary = [f"w{rnd.randrange(40 if family % 3 else 4000)}" for _ in range(60)]
        text = rnd.choices(vocabulary, k=rnd.choice([6, 20, 70, 300]))
        for _ in range(rnd.choice([2, 6, 15])):
            text = list(text) if rnd.random() < 0.5 else text
            for _ in range(rnd.randint(0, 1 + len(text) // 40)):
                text[rnd.randrange(len(text))] = f"e{rnd.randrange(10**6)}"
            rows.append((rnd.randrange(10**6), " ".join(text)))
    return rows


def test_made_up_families(spark):
    rows = made_up(1) + made_up(2)
    docs = spark.createDataFrame([(*r, "x") for r in rows], 'doc_id long, text string, "set" string'.replace('"', "`"))
    for percent in (75, 50):
        got = [tuple(r) for r in near_duplicates(docs, percent=percent).collect()]
        assert sorted(got, key=str) == sorted(by_all_pairs(rows, percent), key=str)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    expected = by_all_pairs(rows)
    assert sorted(r.doc_id or -1 for r in left.collect()) == sorted(i or -1 for i, _, c in expected if i == c)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components(spark):
    rnd = random.Random(4)
    links = [(i, i + 1) for i in range(40)] + [(100 + rnd.randrange(60), 100 + rnd.randrange(60)) for _ in range(40)]
    group = {n: n for link in links for n in link}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: c for n, c in group.items() if n in got}
    assert {n for a, b in links if a != b for n in (a, b)} == set(got)


def test_counting_takes_little_more_memory_than_its_shingles():
    rng = np.random.default_rng(5)
    hashes, sets = rng.integers(0, 1 << 62, 400_000), rng.integers(1, 9000, 400_000)
    hashes[:1000] = hashes[1000:2000]
    values = [[0] * 4, *[None] * 4, [h.tobytes() for h in np.split(hashes, 4)], [s.tobytes() for s in np.split(sets, 4)]]
    batch = jaccard_join._rows(jaccard_join.PACKED_TYPES, values, 4)
    tracemalloc.start()
    try:
        counted = list(jaccard_join.count_shingles(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(r.column("shared").to_numpy(zero_copy_only=False).sum() for r in counted if r.num_rows) == 2 * (sets[:1000] != sets[1000:2000]).sum()
    assert peak < 2 * (hashes.nbytes + sets.nbytes)
