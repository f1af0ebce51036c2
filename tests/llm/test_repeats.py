import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from support import odd_dir, sf_dir

from tracksift.llm.jobs import repeats_job
from tracksift.llm.repeats import remove_repeats
from tracksift.llm.run_length_index import repeated_windows


def by_counting(texts, width):
    """Remove bytes covered by any string of ``width`` bytes that occurs twice."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(hash(d[i:i + width]) for d in data for i in range(len(d) - width + 1))
    out = []
    for d in data:
        gone = bytearray(len(d) + 1)
        last = -1
        for i in range(len(d) - width + 1):
            if counts[hash(d[i:i + width])] > 1:
                for j in range(max(i, last + 1), i + width):
                    gone[j] = 1
                last = i + width - 1
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(gone[i] and not gone[i + 1] for i in range(len(d)))
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def test_index_finds_every_repeat():
    rnd = random.Random(1)
    for _ in range(400):
        letters = b"ab\x00\xff"[:rnd.randint(1, 4)]
        texts = [bytes(rnd.choices(letters, k=rnd.randint(0, 12))) for _ in range(rnd.randint(1, 5))]
        width = rnd.randint(1, 5)
        counts = Counter(t[i:i + width] for t in texts for i in range(len(t) - width + 1))
        expected = [[counts[t[i:i + width]] > 1 for i in range(len(t) - width + 1)] for t in texts]
        assert [r.tolist() for r in repeated_windows(texts, width)] == expected


@pytest.mark.parametrize("folder", ["0.01", "odd"])
def test_job_matches_counting(spark, folder):
    d = odd_dir() if folder == "odd" else sf_dir(folder)
    rows = spark.read.parquet(f"{d}/documents.parquet").collect()
    expected = [(r.doc_id, *x) for r, x in zip(rows, by_counting([r.text for r in rows], 200))]
    got = [tuple(r) for r in repeats_job(spark, d).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert any(0 < r[2] < r[1] for r in got)


@pytest.mark.parametrize("most_bytes", [4_000_000, 100, 0])
def test_odd_rows(spark, most_bytes):
    rnd = random.Random(2)
    # Texts made up of few letters, with copies, overlaps and one long run.
    texts = ["", None, "é" * 40, "ab" * 30, "x" * 9, "x" * 10, *["".join(rnd.choices("abc", k=60)) for _ in range(20)]]
    texts += [texts[7][10:50] + "!" + texts[8][:30], texts[9], texts[9]]
    rows = [(i % 20 or None, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, version int")
    got = remove_repeats(docs, width=10, gram=4, most_bytes=most_bytes).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans"), "kept_sha256").collect()
    expected = [(r[0], *x) for r, x in zip(rows, by_counting(texts, 10))]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert remove_repeats(docs.limit(0)).count() == 0
