"""Token counts of whole texts without shuffling any words.

A text is cut at white space into units that a byte-level BPE tokenizer encodes
independently of each other.  The lengths of the most frequent units are broadcast
as a table of fixed size; other units are encoded once per task and kept in the
task's own cache.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from tracksift.llm.columns import text_column

# Unicode white space as the tokenizer's split pattern has it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# A word with the one space before it, or the white space between words: the
# tokenizer's own split never joins characters of two units.
UNIT = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

FOUND = StructType([StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])


class UnitLengths(dict):
    """Token counts by unit: the broadcast table first, then what this task encoded.
    Beyond ``limit`` encoded units the oldest half is forgotten."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int], limit: int = 400_000):
        super().__init__(frequent)
        self.tokenizer, self.frequent, self.limit = tokenizer, frequent, limit + len(frequent)

    def __missing__(self, unit: str) -> int:
        if len(self) >= self.limit:
            newer = list(self.items())[len(self) // 2:]
            self.clear()
            self.update(self.frequent)
            self.update(newer)
        self[unit] = n = len(self.tokenizer.encode(unit, add_special_tokens=False).ids)
        return n


def frequent_units(docs: DataFrame, per_task: int = 4096, size: int = 65_536) -> list[str]:
    """The most frequent units over all documents, at most ``size`` of them.

    Every task counts its own units and reports its ``per_task`` most frequent ones;
    only those reports are added up, so a unit's total may miss tasks in which it is
    rare.  That can only make the table less useful, never a count wrong.
    """
    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(UNIT.findall(text.as_py() or ""))
            if len(counts) > 100 * per_task:
                counts = Counter(dict(counts.most_common(25 * per_task)))
        units, n = zip(*counts.most_common(per_task)) if counts else ([], [])
        yield pa.RecordBatch.from_arrays([pa.array(units, pa.string()), pa.array(n, pa.int64())], ["unit", "n"])

    reports = docs.select("text").mapInArrow(top, "unit string, n long")
    best = reports.groupBy("unit").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "unit").limit(size)
    return [row.unit for row in best.collect()]


def token_count(docs: DataFrame, tokenizer_file: str) -> Column:
    """Struct column of ``docs.text``: ``n_bytes`` (UTF-8) and ``n_tokens`` of the
    whole text, without added special tokens.  NULL counts as empty.

    The file must hold a byte-level BPE tokenizer whose split pattern keeps words
    with one leading space.  Texts that spell out a special token are encoded whole.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text()
    tokenizer = Tokenizer.from_str(definition)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    units = frequent_units(docs)
    lengths = [len(e.ids) for e in tokenizer.encode_batch(units, add_special_tokens=False)]
    table = spark.sparkContext.broadcast((definition, dict(zip(units, lengths))))

    def start():
        definition, frequent = table.value
        tokenizer = Tokenizer.from_str(definition)
        length = UnitLengths(tokenizer, frequent).__getitem__

        def one(text: str | None) -> tuple[int, int]:
            text = text or ""
            if any(s in text for s in special):
                return len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids)
            return len(text.encode()), sum(map(length, UNIT.findall(text)))
        return one

    return text_column(F.col("text"), FOUND, start)
