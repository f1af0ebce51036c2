import pickle
import random

import pytest
from pyspark.sql import functions as F
from support import odd_dir, sf_dir

from tracksift.llm.decontaminate import (ItemAutomaton, contamination_report, cut_spans, drop_contaminated, item_words,
                                         match_texts, remove_benchmark_spans)
from tracksift.llm.jobs import contamination_job


def by_every_window(words, items, window):
    """Hit word positions and found items, comparing every window with every position."""
    hit, found = set(), set()
    for name, item in items:
        size = min(window, len(item))
        grams = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in grams:
                hit.update(range(i, i + size))
                found.add(name)
    return hit, found


def test_automaton_finds_every_window():
    rnd = random.Random(5)
    for _ in range(300):
        letters = [b"a", b"b", b"c"][:rnd.randint(1, 3)]
        items = [(str(i), rnd.choices(letters, k=rnd.randint(0, 9))) for i in range(rnd.randint(1, 5))]
        window = rnd.randint(1, 5)
        automaton = ItemAutomaton(items, window)
        for _ in range(5):
            words = rnd.choices([*letters, b"x"], k=rnd.randint(0, 20))
            spans, found = automaton.match(words)
            hit = {i for s, e in spans for i in range(s, e)}
            assert (hit, found) == by_every_window(words, items, window)


@pytest.mark.parametrize("folder", ["0.001", "odd"])
def test_report_matches_every_window(spark, folder):
    d = odd_dir() if folder == "odd" else sf_dir(folder)
    items = {(str(r.item_id), tuple(item_words(r.text))) for r in spark.read.parquet(f"{d}/benchmark.parquet").collect()
             if r.item_id is not None and r.text is not None}
    expected = []
    for r in spark.read.parquet(f"{d}/documents.parquet").collect():
        words = item_words(r.text)
        hit, found = by_every_window(words, items, 13)
        expected.append((r.doc_id, len(words), len(hit), len(found), len(hit) > 0 and 20 * len(hit) >= len(words)))
    got = [(r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated) for r in contamination_job(spark, d).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert any(r[-1] for r in got)


def test_odd_rows(spark):
    # Sentences made up for this test.
    items = spark.createDataFrame([(1, "One two three"), (None, "four five"), (2, None), (3, "..."), (1, "One two three")],
                                  "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, "So: ONE, two; three! end", 9), (None, None, 9), (3, "", 9), (4, "four five", 9), (4, "four five", 9)],
        "doc_id long, text string, n_hit int")
    rows = contamination_report(docs, items).select("doc_id", "n_words", "n_hit", "items").collect()
    assert sorted(map(tuple, rows), key=str) == [
        (1, 5, 3, ["1"]), (3, 0, 0, []), (4, 2, 0, []), (4, 2, 0, []), (None, 0, 0, [])]
    assert contamination_report(docs.limit(0), items).count() == 0
    assert drop_contaminated(docs, items.limit(0)).count() == 5
    assert sorted(r.doc_id or 0 for r in drop_contaminated(docs, items).collect()) == [0, 3, 4, 4]
    cut = remove_benchmark_spans(docs.withColumn("spans", F.lit("kept")), items, least=3)
    assert cut.columns == [*docs.columns, "spans"] and {r.spans for r in cut.collect()} == {"kept"}
    assert {r.text for r in cut.collect()} == {"So:  end".replace("  ", " ! "), None, "", "four five"}


def test_blocks_of_items_find_the_same(spark):
    d = sf_dir("0.001")
    docs, items = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("documents", "benchmark"))
    one = contamination_report(docs, items)
    many = contamination_report(docs, items, words_per_block=500)
    assert one.select("doc_id", "n_hit", "items").exceptAll(many.select("doc_id", "n_hit", "items")).count() == 0
    assert many.where(F.col("n_hit") > 0).count() > 0


def test_each_automaton_is_built_once_for_all_texts(monkeypatch):
    built = []
    build = ItemAutomaton.__init__
    monkeypatch.setattr(ItemAutomaton, "__init__", lambda self, *a: (built.append(1), build(self, *a))[1])
    items = [(str(i), [b"w%d" % (i + k) for k in range(20)]) for i in range(0, 3000, 20)]
    blocks = [pickle.dumps(items[i::5]) for i in range(5)]
    texts = [" ".join(f"w{i + k}" for k in range(30)) for i in range(500)] + [None, "", "w1 " * 100_000]
    found = list(match_texts(texts, blocks, 13))
    assert len(built) == 5
    monkeypatch.undo()
    whole = ItemAutomaton(items, 13)
    assert [(n, *whole.match(item_words(t))) for (n, _, _), t in zip(found, texts)] == found
    assert sum(bool(names) for _, _, names in found) > 400


def test_cut_spans():
    assert cut_spans("a b, c! d", [[1, 3]]) == "a ! d"
    assert cut_spans(None, [[0, 1]]) is None
