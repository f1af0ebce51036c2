import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from support import odd_dir, sf_dir

from tracksift.llm.jobs import quality_job, toxicity_job
from tracksift.llm.ordinal import FOUND, graded_quality
from tracksift.llm.preferences import format_preferences
from tracksift.llm.quality_rules import drop_low_quality, fit_rules, learn_rules
from tracksift.llm.toxicity import toxicity


def counted(text):
    words = [w for w in re.split("[\x20\x09-\x0D]+", text or "") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(again), len(words) < 50 or 100 * len(again) > 50 * len(words))


@pytest.mark.parametrize("folder", ["0.01", "odd"])
def test_quality_counts(spark, folder):
    d = odd_dir() if folder == "odd" else sf_dir(folder)
    expected = [(r.doc_id, *counted(r.text)) for r in spark.read.parquet(f"{d}/documents.parquet").collect()]
    rows = quality_job(spark, d).collect()
    assert sorted((tuple(r)[:7] for r in rows), key=str) == sorted(expected, key=str)
    assert not any(r.kept and r.base_failed for r in rows)


def test_quality_rules_agree_with_labels(spark):
    d = sf_dir("0.1")
    rows = quality_job(spark, d).join(spark.read.parquet(f"{d}/labels.parquet"), "doc_id").where("NOT base_failed").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in rows]) > 0.98


def test_quality_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (None, "a b", 5), (2, "x " * 99, 5)], "doc_id long, text string, n_words int")
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, quality int")
    assert drop_low_quality(docs, fit_rules(docs, labels.limit(0))).columns == docs.columns
    assert fit_rules(docs.limit(0), labels) == []
    assert learn_rules({"n_words": np.arange(90.0)}, np.arange(90) < 30)[0].covers({"n_words": np.array([3.0, 80.0])}).tolist() == [True, False]


def test_toxicity_on_held_out_documents(spark):
    d = sf_dir("0.1")
    rows = toxicity_job(spark, d).join(spark.read.parquet(f"{d}/labels.parquet"), "doc_id").where("held_out").collect()
    scores, toxic = np.array([r.score for r in rows]), np.array([r.toxic == 1 for r in rows])
    order = np.argsort(np.argsort(scores))
    area = (order[toxic].mean() - (toxic.sum() - 1) / 2) / (~toxic).sum()
    assert area > 0.93 and ((scores >= 0) & (scores <= 1)).all()


def test_toxicity_odd_rows(spark):
    rows = toxicity_job(spark, odd_dir())
    assert rows.count() == spark.read.parquet(f"{odd_dir()}/documents.parquet").count()
    assert rows.where("score IS NULL").count() == 0


def test_toxicity_reads_whole_words_and_text_without_spaces(spark):
    # Words made up for this test: they differ only after their fourth letter, or stand within a long run.
    rows = []
    for i in range(1200):
        toxic = int(i % 4 == 0)
        told = ("кодовик" if toxic else "кодовый", "plainish" if toxic else "plainest",
                f"字{i}文本很长没有空格{'坏话语' if toxic else '好话语'}然后继续写下去{i}")[i // 4 % 3]
        rows.append((i, f"word{i % 11} other{i % 7} {told}.", toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), F.col("doc_id") < 900)
    held_out = docs.where("doc_id >= 900").withColumn("score", score).collect()
    assert min(r.score for r in held_out if r.toxic) > max(r.score for r in held_out if not r.toxic)
    assert docs.limit(0).withColumn("score", score).count() == 0


def test_graded_quality_orders_grades(spark):
    # Words and grades made up for this test.
    docs = spark.createDataFrame([(i, f"word{i % 7} " * 5 + ("bad", "fair", "fine")[i % 3]) for i in range(300)] + [(None, None)],
                                 "doc_id long, text string")
    ratings = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 3).alias("grade"))
    scored = docs.select("doc_id", graded_quality(docs, ratings, wanted=2).alias("g")).select("doc_id", "g.*")
    assert scored.columns == ["doc_id", *FOUND.names] and scored.count() == 301
    means = {r.k: r.m for r in scored.where("doc_id >= 200").groupBy((F.col("doc_id") % 3).alias("k")).agg(
        F.avg("expected_grade").alias("m")).collect()}
    assert means[0] < means[1] < means[2]


def test_preferences(spark):
    # Chat turns made up for this test.
    ask, good, poor = ("user", "Hi?"), ("assistant", "Hello!"), ("assistant", "No.")
    pairs = [(1, [ask, good], [ask, poor]), (2, [ask, good], [ask, good]), (3, None, []), (4, [(None, None)], [ask])]
    turns = "array<struct<role:string,text:string>>"
    rows = spark.createDataFrame(pairs, f"conv_id long, chosen {turns}, rejected {turns}")
    out = {r.conv_id: r for r in format_preferences(rows).collect()}
    assert out[1].prompt == "<|user|>\nHi?\n" == out[2].prompt
    assert out[1].chosen == "<|assistant|>\nHello!\n" and out[1].rejected == "<|assistant|>\nNo.\n"
    assert [out[1].chosen[m.start:m.end] for m in out[1].chosen_mask] == ["Hello!\n"]
    assert (out[3].prompt, out[3].chosen, out[3].rejected_mask) == ("", "", [])
    assert out[4].chosen == "<||>\n\n" and out[4].chosen_mask == []
    assert format_preferences(rows.limit(0)).count() == 0
