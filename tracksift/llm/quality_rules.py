"""Quality rules: a decision list learned from labelled text statistics.

Sequential covering grows one conjunction of thresholds at a time on the labelled
documents, prunes it on documents held back, and goes on with those it does not
cover.  The list becomes one ordered conditional expression over statistics that
Spark's own functions compute.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksift.llm.samples import spread_sample

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What rules may test: counts set in relation to the document's size.
MEASURES = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines": "n_dup_lines",
    "n_words": "n_words",
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often and deep
    inside other functions ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(ordered: Column) -> Column:
        """Equal windows lie side by side in ``ordered``."""
        beside = F.zip_with(ordered, F.slice(ordered, F.lit(2), F.size(ordered)), lambda a, b: F.when(
            a["window"] == b["window"], F.array(*[x["at"] + k for x in (a, b) for k in range(3)])))
        return F.size(F.array_distinct(F.flatten(F.filter(beside, lambda places: places.isNotNull()))))

    def count(windows: Column) -> Column:
        placed = F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("at")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(F.sort_array(placed), covered))

    return F.when(F.size(words) < 3, 0).otherwise(let(windows, count))


def with_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` with counts over the whole text; NULL counts as empty.

    ``n_words`` (split at white space), ``word_chars`` (characters in words),
    ``n_symbols``, ``n_marks`` (! and ?), ``n_capitals`` (A-Z), ``n_dup_lines``
    (lines with a word that equal an earlier line) and ``n_repeat_words`` (words in
    three-word windows that occur at least twice).
    """
    def without(characters: str) -> Column:
        return F.length(F.translate("text", characters, ""))

    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    words = F.filter(F.split("text", SPACE), lambda word: word != "")
    counts = {
        "word_chars": without(SPACES),
        "n_symbols": F.length("text") - without(SYMBOLS),
        "n_marks": F.length("text") - without("!?"),
        "n_capitals": F.length("text") - without(CAPITALS),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "words": let(words, lambda x: F.struct(F.size(x).alias("n"), repeated_words(x).alias("repeated"))),
    }
    counted = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", *[value.alias(name) for name, value in counts.items()])
    counted = counted.withColumns({"n_words": F.col("words.n"), "n_repeat_words": F.col("words.repeated")})
    return counted.select("doc_id", *[F.col(c).cast("long").alias(c) for c in COUNTS])


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.measure] >= self.threshold) == self.above

    def sql(self) -> str:
        return f"{MEASURES[self.measure]} {'>=' if self.above else '<'} {self.threshold!r}D"


@dataclass(frozen=True)
class Rule:
    """Documents for which all conditions hold are rejected."""

    conditions: tuple[Condition, ...]

    def covers(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return np.logical_and.reduce([c.holds(values) for c in self.conditions])

    def sql(self) -> str:
        return " AND ".join(c.sql() for c in self.conditions)


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition with the highest information gain until only bad documents
    are covered or nothing is gained."""
    covered, conditions = np.ones(len(bad), bool), []
    while (bad & covered).any() and (~bad & covered).any():
        p, n = (bad & covered).sum(), covered.sum()
        best, gain = None, 1e-9
        for measure, column in values.items():
            steps = np.unique(np.quantile(column[covered], np.linspace(0, 1, 65)))
            for threshold in (steps[1:] + steps[:-1]) / 2:
                for above in (True, False):
                    inside = covered & ((column >= threshold) == above)
                    hit = (bad & inside).sum()
                    if hit and hit * (np.log2(hit / inside.sum()) - np.log2(p / n)) > gain:
                        gain = hit * (np.log2(hit / inside.sum()) - np.log2(p / n))
                        best = Condition(measure, above, float(threshold))
        if best is None:
            break
        conditions.append(best)
        covered &= best.holds(values)
    return Rule(tuple(conditions))


def _worth(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> float:
    covered = rule.covers(values)
    return ((bad & covered).sum() - (~bad & covered).sum()) / max(covered.sum(), 1)


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, *, most_rules: int = 12,
                least_precision: float = 0.9) -> list[Rule]:
    """Ordered rules that reject bad documents.

    Every third document is held back for pruning: a rule loses its last conditions
    as long as that doesn't make it worse there, and learning stops at the first
    rule that is right for less than ``least_precision`` of all documents it covers.
    """
    rules, left = [], np.ones(len(bad), bool)
    held = np.arange(len(bad)) % 3 == 2
    while (bad & left).any() and len(rules) < most_rules:
        grow, prune = left & ~held, left & held
        rule = _grow({k: v[grow] for k, v in values.items()}, bad[grow])
        if not rule.conditions:
            break
        part = {k: v[prune] for k, v in values.items()}
        shorter = [Rule(rule.conditions[:k]) for k in range(1, len(rule.conditions) + 1)]
        rule = max(shorter, key=lambda r: (_worth(r, part, bad[prune]), -len(r.conditions)))
        covered = left & rule.covers(values)
        if (bad & covered).sum() < least_precision * covered.sum():
            break
        rules.append(rule)
        left &= ~covered
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, *, most_labelled: int = 12_000) -> list[Rule]:
    """Rules learned from at most ``most_labelled`` documents with a ``quality`` label
    (0 is bad).  Without bad examples there are none and nothing is rejected."""
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality").distinct()
    chosen = F.broadcast(spread_sample(known, most_labelled))
    counts = with_counts(docs.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi"))
    rows = counts.join(chosen, "doc_id").select("quality", *[F.expr(e).cast("double").alias(m) for m, e in MEASURES.items()])
    rows = rows.orderBy(F.xxhash64(*MEASURES), *MEASURES).collect()
    values = {m: np.array([r[m] for r in rows], float) for m in MEASURES}
    return learn_rules(values, np.array([r.quality == 0 for r in rows], bool)) if rows else []


def verdict(rules: list[Rule]) -> Column:
    """False where the first rule that applies rejects the document, else true."""
    if not rules:
        return F.lit(True)
    first, *others = rules
    out = F.when(F.expr(first.sql()), False)
    for rule in others:
        out = out.when(F.expr(rule.sql()), False)
    return out.otherwise(True)


def judged(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return with_counts(docs).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & verdict(rules))


def quality_report(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Counts per document, ``base_failed`` (fewer than 50 words, or more than half of
    them in repeated three-word windows) and ``kept``.  One row per input row."""
    return judged(docs.select("doc_id", "text"), rules)


def drop_low_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` without the documents that ``quality_report`` doesn't keep."""
    whole = docs.select(F.struct("*").alias("doc_id"), "text")
    return judged(whole, rules).where("kept").select("doc_id.*")
