"""Benchmark decontamination with a generalised suffix automaton.

The words of all benchmark items form one automaton.  Document words are streamed
through it while the length of the longest match that ends at each word is
tracked; a match at least as long as the window (or a whole shorter item) marks
its words as hit.  Documents whose hit words exceed a share of their words count
as contaminated.  The documents are never shuffled.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from tracksift.llm.columns import batch_column, text_column, with_fields

# A-Z become a-z; every ASCII character that is no letter or digit becomes a space.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

FOUND = StructType([
    StructField("n_words", LongType()),
    StructField("n_hit", LongType()),
    StructField("n_items", LongType()),
    StructField("items", ArrayType(StringType())),
    StructField("spans", ArrayType(ArrayType(LongType()))),
    StructField("contaminated", BooleanType()),
])


def item_words(text: str | None) -> list[bytes]:
    """Words of a text: runs of letters a-z (after lowering A-Z), digits and
    non-ASCII characters, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


class ItemAutomaton:
    """Suffix automaton of many word sequences, with the items behind each window."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.vocab: dict[bytes, int] = {}
        self.length, self.link = [0], [-1]
        self.next: list[dict[int, int]] = [{}]
        coded = [(name, [self.vocab.setdefault(w, len(self.vocab)) for w in words]) for name, words in items if words]
        ends = [(name, codes, self._add(codes)) for name, codes in coded]
        # The state on the suffix path that holds the string of exactly `window` words.
        order = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        self.anchor = [0] * len(self.length)
        self.short: list[tuple] = [()] * len(self.length)
        self.items: dict[int, set[str]] = {}
        whole: dict[int, set[str]] = {}
        for name, codes, states in ends:
            if len(codes) < window:
                whole.setdefault(states[-1], set()).add(name)
        for v in order:
            up = self.link[v]
            if self.length[v] >= window:
                self.anchor[v] = self.anchor[up] if self.length[up] >= window else v
            own = ((self.length[v], frozenset(whole[v])),) if v in whole else ()
            self.short[v] = own + self.short[up]
        for name, codes, states in ends:
            for v in states[window - 1:]:
                self.items.setdefault(self.anchor[v], set()).add(name)
        self.least = min([min(len(codes), window) for _, codes, _ in ends], default=window)
        self.pairs = np.zeros(1 << 20, bool)
        for _, codes, _ in ends:
            c = np.array(codes, np.int64)
            self.pairs[self._pair(c[:-1], c[1:])] = True

    @staticmethod
    def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * 1_000_003 + b * 8_191) & ((1 << 20) - 1)

    def _new(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(follow)
        return len(self.length) - 1

    def _split(self, p: int, q: int, code: int) -> int:
        """State for the strings of q that extend p's longest string, split off q."""
        copy = self._new(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = copy
        while p >= 0 and self.next[p].get(code) == q:
            self.next[p][code] = copy
            p = self.link[p]
        return copy

    def _add(self, codes: list[int]) -> list[int]:
        """Insert one sequence; the state of each of its prefixes."""
        last, states = 0, []
        for code in codes:
            q = self.next[last].get(code)
            if q is not None:
                last = q if self.length[q] == self.length[last] + 1 else self._split(last, q, code)
                states.append(last)
                continue
            state, p = self._new(self.length[last] + 1, 0, {}), last
            while p >= 0 and code not in self.next[p]:
                self.next[p][code] = state
                p = self.link[p]
            if p >= 0:
                q = self.next[p][code]
                self.link[state] = q if self.length[q] == self.length[p] + 1 else self._split(p, q, code)
            last = state
            states.append(last)
        return states

    def stretches(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Parts of a document that can hold a window: all their neighbouring words
        are neighbours in some item, too (up to hash collisions)."""
        if self.least < 2:
            yield 0, len(codes)
            return
        linked = (codes[:-1] >= 0) & (codes[1:] >= 0)
        linked &= self.pairs[self._pair(codes[:-1], codes[1:])]
        edge = np.flatnonzero(np.diff(np.concatenate([[False], linked, [False]])))
        for start, end in edge.reshape(-1, 2):
            if end - start + 1 >= self.least:
                yield int(start), int(end) + 1

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit spans of words (start, end exclusive; sorted, disjoint) and the items
        whose windows occur."""
        known = self.vocab.get
        codes = np.fromiter((known(w, -1) for w in words), np.int64, len(words))
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        if len(codes) < self.least:
            return spans, items
        for start, end in self.stretches(codes):
            state = length = 0
            for i, code in enumerate(codes[start:end].tolist(), start):
                while state and code not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                state = self.next[state].get(code, 0)
                length = length + 1 if state else 0
                longest = 0
                if length >= self.window:
                    longest = self.window
                    items |= self.items.get(self.anchor[state], set())
                for size, names in self.short[state]:
                    if size <= length:
                        longest = max(longest, size)
                        items |= names
                if longest:
                    first = i + 1 - longest
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append((first, i + 1))
        return spans, items


@lru_cache(maxsize=1)
def _automaton(block: bytes, window: int) -> ItemAutomaton:
    return ItemAutomaton(pickle.loads(block), window)


def _blocks(items: DataFrame, item_id: str, text: str, words_per_block: int) -> Iterator[bytes]:
    block, size = [], 0
    rows = items.where(F.col(item_id).isNotNull() & F.col(text).isNotNull())
    for name, value in rows.select(F.col(item_id).cast("string"), text).distinct().toLocalIterator():
        block.append((name, item_words(value)))
        size += len(block[-1][1])
        if size >= words_per_block:
            yield pickle.dumps(block)
            block, size = [], 0
    yield pickle.dumps(block)


def match_texts(texts: list[str | None], blocks: Iterable[bytes], window: int) -> Iterator[tuple[int, list, set[str]]]:
    """Number of words, hit spans and found items of each text.  All texts pass one
    block's automaton before the next one is built."""
    found: list[tuple[int, list, set[str]]] = [(0, [], set())] * len(texts)
    for block in blocks:
        automaton = _automaton(block, window)
        for i, text in enumerate(texts):
            words = item_words(text)
            spans, names = automaton.match(words)
            _, earlier, known = found[i]
            found[i] = len(words), join_spans(earlier + spans) if earlier else spans, known | names
    return iter(found)


def contamination(items: DataFrame, text: Column, *, item_id: str = "item_id", item_text: str = "text",
                  window: int = 13, words_per_hit: int = 20, words_per_block: int = 200_000) -> Column:
    """Struct column saying what of ``items`` occurs in ``text``.

    A window is ``window`` consecutive words of an item, or all words of a shorter
    one.  Fields: ``n_words``, ``n_hit`` (words inside an occurring window),
    ``items`` and ``n_items`` (ids of items with occurring windows, sorted as
    strings), ``spans`` (hit words as [start, end)) and ``contaminated`` (at
    least one word in ``words_per_hit`` is a hit).  NULL and empty texts have no words and no
    hits; items without id or text are left out, repeated ones count once.

    Only the items' words travel to the tasks, in blocks of ``words_per_block``;
    a task holds the automaton of one block at a time, so a benchmark of any size
    needs the memory of one automaton besides its own text.  With several blocks,
    each automaton is built once per batch of documents.
    """
    spark = items.sparkSession
    blocks = [spark.sparkContext.broadcast(b) for b in _blocks(items, item_id, item_text, words_per_block)]

    def start():
        def found(texts: list[str | None]) -> Iterator[tuple]:
            for n_words, spans, names in match_texts(texts, (b.value for b in blocks), window):
                n_hit = sum(e - s for s, e in spans)
                yield (n_words, n_hit, len(names), sorted(names), [list(s) for s in spans],
                       n_hit > 0 and n_hit * words_per_hit >= n_words)
        return found

    return batch_column(text, FOUND, start)


def join_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of spans as sorted, disjoint, non-touching spans."""
    out: list[tuple[int, int]] = []
    for s, e in sorted(spans):
        if out and s <= out[-1][1]:
            out[-1] = (out[-1][0], max(e, out[-1][1]))
        else:
            out.append((s, e))
    return out


def contamination_report(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """One row per document: its id and the fields of ``contamination``."""
    return with_fields(docs, contamination(items, F.col("text"), **options), FOUND, ["doc_id"])


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without its contaminated documents; the others stay as they are."""
    return docs.where(~contamination(items, F.col("text"), **options)["contaminated"])


def cut_spans(text: str | None, spans: list[list[int]]) -> str | None:
    """``text`` without the given spans of words and the separators inside them."""
    if text is None or not spans:
        return text
    data = text.encode("utf-8", "replace")
    edges = np.flatnonzero(np.diff(np.concatenate([[32], np.frombuffer(data.translate(FOLD), np.uint8), [32]]) != 32))
    starts, ends = edges[::2], edges[1::2]
    out, at = [], 0
    for s, e in spans:
        out.append(data[at:starts[s]])
        at = ends[e - 1]
    return b"".join([*out, data[at:]]).decode("utf-8")


def remove_benchmark_spans(docs: DataFrame, items: DataFrame, *, least: int = 13, **options) -> DataFrame:
    """``docs`` with every hit span of at least ``least`` words cut out of ``text``;
    a NULL text stays NULL and texts without such spans stay as they are."""
    schema = StructType([StructField("text", StringType())])
    spans = contamination(items, F.col("text"), **options)["spans"]
    cut = text_column(F.struct(F.col("text").alias("text"), spans.alias("spans")), schema, lambda: lambda row: (
        cut_spans(row["text"], [s for s in row["spans"] if s[1] - s[0] >= least]),))
    return docs.withColumn("text", cut["text"])
