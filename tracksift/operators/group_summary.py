"""Totals and order statistics of an indexed number for every value of an indexed
category, from the two indexes alone.

The value at a given rank is found digit by digit from the highest: the rows that
still match are counted by their next digits, and the counts say which digits the
ranked row has.  All groups advance together, ``DIGITS`` digits with each pass over
the words; no row is decoded and no group is sorted or gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksift.context import saved
from tracksift.operators.bitslice import gather, index_meta, word_totals

DIGITS = 4
RANKS = ("smallest", "median", "largest")


def digits_at(pattern: int, low: int, high: int) -> str:
    """Rows of a word whose digits from ``low`` to ``high - 1`` are those of ``pattern``."""
    return " & ".join(f"s{i}" if pattern >> (i - low) & 1 else f"(~s{i})" for i in range(low, high))


def next_digits(words: DataFrame, state: DataFrame, high: int, n_bits: int) -> DataFrame:
    """``state`` after one pass: digits from ``high - 1`` down to ``low`` are known too."""
    low = max(0, high - DIGITS)
    patterns = range(1 << (high - low))
    known = words.join(state, words["value"].eqNullSafe(state["group"])).selectExpr("*", *[
        " & ".join(["present", *[f"(~(s{i} ^ -(shiftright({rank}, {i}) & 1L)))" for i in range(high, n_bits)]]) + f" AS {rank}_rows"
        for rank in RANKS])
    kept = [c for c in state.columns if c != "group"]
    counted = known.groupBy("group").agg(F.expr(f"first(struct({', '.join(kept)}))").alias("before"), *[
        F.expr(f"array({', '.join(f'sum(bit_count({rank}_rows & {digits_at(p, low, high)}))' for p in patterns)})").alias(f"{rank}_counts")
        for rank in RANKS]).select("group", "before.*", *[f"{rank}_counts" for rank in RANKS])
    found = []
    for rank in RANKS:
        upto = [" + ".join(f"{rank}_counts[{q}]" for q in range(p + 1)) for p in patterns]
        reached = [f"WHEN {rank}_left > 0 AND {rank}_left <= {total} THEN" for total in upto]
        digits = " ".join(f"{case} {p}L" for p, case in enumerate(reached))
        passed = " ".join(f"{case} {total}" for case, total in zip(reached, ["0L", *upto]))
        found += [f"{rank} + shiftleft(CASE {digits} END, {low}) AS {rank}", f"{rank}_left - CASE {passed} END AS {rank}_left"]
    return saved(counted.selectExpr("group", "n_rows", "n", "total", *found), "ranks")


def group_summary(groups: DataFrame, numbers: DataFrame) -> DataFrame:
    """Per value of the bitmap index ``groups``: ``n_rows``; of the bit-sliced index
    ``numbers``, ``n`` present rows, their exact ``total`` (0 without any), and the
    ``smallest``, ``median`` (the lower of two middle ones) and ``largest``, NULL
    without any.  NULL is a value of its own."""
    offset, n_bits = index_meta(numbers) or (0, 1)
    slices = [f"s{i}" for i in range(n_bits)]
    held = groups.join(gather(numbers, n_bits).select("word_id", "present", *slices), "word_id", "left")
    words = saved(held.select("value", "bits", F.lit(offset).cast("long").alias("offset"), *[
        F.expr(f"coalesce({c} & bits, 0L) AS {c}") for c in ("present", *slices)]), "group-words")
    totals = words.groupBy(F.col("value").alias("group")).agg(
        F.sum(F.bit_count("bits")).cast("long").alias("n_rows"), *word_totals(slices))
    first = {"smallest": F.least(F.lit(1), "n"), "median": F.expr("(n + 1) div 2"), "largest": F.col("n")}
    state = saved(totals.select("*", *[F.lit(0).cast("long").alias(r) for r in RANKS],
                                *[first[r].cast("long").alias(f"{r}_left") for r in RANKS]), "ranks")
    for high in range(n_bits, 0, -DIGITS):
        state = next_digits(words, state, high, n_bits)
    return state.select(F.col("group").alias("value"), "n_rows", "n", "total", *[(F.col(r) + F.lit(offset)).alias(r) for r in RANKS])
