import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from support import odd_dir, sf_dir
from tokenizers import Tokenizer

from tracksift.llm.jobs import packing_job, token_count_job, tokenizer_file
from tracksift.llm.packing import fill_patterns, knapsack, pack
from tracksift.llm.token_counts import token_count

# Texts made up to hold unusual white space, marks and special strings.
ODD = ["", None, " ", "  a  b ", "a\n\n b\t\tc", "it's  we'll x", "x <|endoftext|>  y", "  <|endoftext|>", "\x1c a\x1d\x85b",
       "é ́a", "ΑΣ ΑΣ. İI", "日本語 text", "'s 's'ts", "a" * 5000 + " b" * 9000, "<|startoftext|>a",
       "word!! a_b_ x..., (y;) don't! dogs'. 5%) ñ…! №7- ½/ ⅷ) \U0001f600! e\u0301. $$$ a$'s ^a^ ~~b~~", "\xa0a.\u2003b,\r\nc\x0b d\x0c",
       *[letter + mark + "a b" for letter, mark in zip("HJTWY", "\u0331\u030c\u0308\u030a\u030a")]]


def odd_docs(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(ODD)] + [(None, "x y"), (3, "  a  b ")],
                                 "doc_id long, text string")


@pytest.mark.parametrize("folder", ["0.01", "odd", None])
def test_counts_are_the_tokenizers(spark, folder):
    file = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    d = odd_dir() if folder == "odd" else folder and sf_dir(folder)
    docs = spark.read.parquet(f"{d}/documents.parquet") if d else odd_docs(spark)
    got = [tuple(r) for r in (token_count_job(spark, d) if d else docs.select(
        "doc_id", token_count(docs, file).alias("c")).select("doc_id", "c.*")).collect()]
    rows = docs.select("doc_id", "text").collect()
    counts = [len(e.ids) for e in tokenizer.encode_batch([r.text or "" for r in rows], add_special_tokens=False)]
    expected = [(r.doc_id, len((r.text or "").encode()), n) + ((n > 512,) if d else ()) for r, n in zip(rows, counts)]
    assert sorted(got, key=str) == sorted(expected, key=str)


def check_packing(rows, packed, capacity, file):
    """Every document's ids lie in exactly one piece each; sequences are gapless."""
    tokenizer = Tokenizer.from_file(file)
    encoded = tokenizer.encode_batch([r.text or "" for r in rows], add_special_tokens=False)
    expected = []
    for r, e in zip(rows, encoded):
        ids = np.array([*e.ids, 2], "<u4")
        for start in range(0, len(ids), capacity):
            piece = ids[start:start + capacity]
            content = piece.tolist() if "ids" in packed[0] else zlib.crc32(piece.tobytes())
            expected.append((r.doc_id, start, len(piece), content, len(ids)))
    assert sorted((tuple(p)[:5] for p in packed), key=str) == sorted(expected, key=str)
    sequences = {}
    for p in packed:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    return sum(p.length for p in packed) / (capacity * len(sequences))


@pytest.mark.parametrize("folder", ["0.01", "odd"])
def test_packing(spark, folder):
    d = odd_dir() if folder == "odd" else sf_dir(folder)
    rows = spark.read.parquet(f"{d}/documents.parquet").collect()
    filled = check_packing(rows, packing_job(spark, d).collect(), 4096, tokenizer_file("word_bpe_49k.json"))
    assert filled > 0.97 if folder == "0.01" else filled > 0.9


def test_packing_odd_texts(spark):
    file = tokenizer_file("word_bpe_49k.json")
    docs = odd_docs(spark)
    packed = pack(docs, file, capacity=64, classes=16, lanes=4)
    assert "ids" in packed.columns
    check_packing(docs.collect(), packed.collect(), 64, file)
    assert pack(docs.limit(0), file).count() == 0


def test_patterns_hold_the_demand_with_few_sequences():
    rnd = np.random.default_rng(3)
    for units in (1, 7, 64):
        for _ in range(10):
            demand = rnd.integers(0, 400, units) * (rnd.random(units) < 0.7)
            p = fill_patterns(demand)
            assert (p.uses @ p.counts == demand).all()
            assert (p.counts @ np.arange(1, units + 1) <= units).all()
            # No sequence holds more than a worth of 1, so none of the packings has fewer than the demand's.
            assert knapsack(p.prices, units) @ p.prices <= 1 + 1e-6
            assert units < 64 or p.uses.sum() <= demand @ p.prices * 1.02 + 5
