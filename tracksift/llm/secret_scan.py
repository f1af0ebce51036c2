"""Secret scan: fixed credential patterns plus assignments of literals to sensitive names.

Source and configuration text is lexed into name-literal pairs.  Names that are
assigned another name take over its literal, so a constant that only later flows
into a password is found where it is written.  A literal is scored by the most
sensitive name that it reaches and by how much it looks like a credential.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from tracksift.llm.columns import text_column

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "literal")

# name = literal, name: literal, name := literal, "name" => literal, name: type = literal;
# the right side is a quoted string, a name or a bare word.
KEY = r"""[A-Za-z_][A-Za-z0-9_.-]*+"""
SIGN = r"""(?::=|=>|=(?!=)|:(?![:/]))"""
TYPE = r"""(?:&(?:'\w+\x20)?)?[A-Za-z_][\w.]*+(?:\[[^=\n"']{0,200}\]|<[^=\n"']{0,200}>)?\??"""
TYPED = (rf""":[\x20\t]*{TYPE}(?:[\x20\t]*\|[\x20\t]*{TYPE})*"""
         r"""(?:[\x20\t]+=(?=[\x20\t]*["'A-Za-z_])|=(?=[\x20\t]*["']))""")
# A bare word ends at white space, quotes and brackets, and at a separator that ends
# the statement or that another pair follows.
BARE = (r"""(?:[A-Za-z0-9_+/.=!$%*@^~\xa1-ԯ-]|\\(?![\s"']|\Z)|"""
        rf"""(?![,;](?:[\s"'`()\[\]{{}}<>]|\Z))[&,:;?#|](?!{KEY}["']?[\x20\t]*{SIGN}))++""")
PAIR = re.compile(
    rf"""(?<![A-Za-z0-9_.-])({KEY})["']?\]?\??[\x20\t]*(?:{TYPED}|{SIGN})[\x20\t]*"""
    rf"""(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|({BARE}))""", re.ASCII)
#: ``$name`` stands for what the name holds.
REFERENCE = re.compile(r"\$?([A-Za-z_][A-Za-z0-9_.-]*)", re.ASCII)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", re.ASCII)

#: An authorization header's token, in whatever text it stands; plain words have no digit.
BEARER = re.compile(r"\b[Bb]earer[\x20\t]+(?=[A-Za-z._~+/=-]*[0-9])([A-Za-z0-9._~+/=-]{6,})", re.ASCII)

#: How sensitive a name is that has a part, or two parts, ending in one of these.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "credential": 0.9,
    "credentials": 0.9, "token": 0.9, "apikey": 1.0, "privatekey": 1.0, "accesskey": 1.0, "authkey": 1.0,
}
#: Values that stand for a credential without being one.
PLACEHOLDERS = {
    "", "none", "null", "true", "false", "changeme", "example", "password", "passwd", "secret", "token", "string",
    "required", "optional", "undefined", "redacted", "hidden", "your_password", "your_token", "your_api_key",
}

SPANS = ArrayType(StructType([
    StructField("kind", StringType()),
    StructField("start", IntegerType()),
    StructField("end", IntegerType()),
    StructField("score", DoubleType()),
]))
FOUND = StructType([StructField("spans", SPANS)])


@lru_cache(maxsize=100_000)
def sensitivity(name: str) -> float:
    """0 to 1: how likely something stored under this name is a credential."""
    parts = [p.lower() for p in PART.findall(name)]
    pairs = [a + b for a, b in zip(parts, parts[1:])]
    return max((weight for p in parts + pairs for word, weight in SENSITIVE.items() if p.endswith(word)), default=0.0)


def strength(literal: str) -> float:
    """0 to 1: how much a literal looks like a credential: not short, no placeholder,
    characters varied.  Several words may be a passphrase, unless one of them names a
    credential, as in a form's "enter your password"."""
    words = literal.lower().split()
    if len(literal) < 6 or literal.lower() in PLACEHOLDERS or len(words) > 1 and any(map(sensitivity, words)):
        return 0.0
    bits = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    return min(1.0, bits / 3.0)


def reached_levels(names: Iterable[str], sources: dict[str, list[str]]) -> dict[str, float]:
    """For each name whose value reaches a sensitive one, the highest sensitivity that
    it reaches.  ``sources`` has the names that each name is assigned; starting from
    the most sensitive names, each name is visited once."""
    levels: dict[str, float] = {}
    for name in sorted({n for n in names if sensitivity(n)}, key=sensitivity, reverse=True):
        ahead = [name]
        while ahead:
            source = ahead.pop()
            if source not in levels:
                levels[source] = sensitivity(name)
                ahead += sources.get(source, ())
    return levels


def assigned_literals(text: str) -> Iterator[tuple[int, int, float]]:
    """Literals that reach a sensitive name, as (start, end, score)."""
    literals: list[tuple[str, int, int]] = []
    sources: dict[str, list[str]] = {}  # name -> names that it is assigned
    for m in PAIR.finditer(text):
        group = m.lastindex
        value = m[group]
        if group == 4 and (name := REFERENCE.fullmatch(value)):
            sources.setdefault(m[1], []).append(name[1])
            if value[0] == "$":
                continue
        literals.append((m[1], m.start(group), m.end(group)))
    assigned = {name for name, _, _ in literals}
    levels = reached_levels(assigned | sources.keys(), sources)
    for name, start, end in literals:
        if name in levels and text[start:end] not in assigned:
            yield start, end, levels[name] * strength(text[start:end])


def scan(text: str | None, least_score: float = 0.6) -> list[tuple[str, int, int, float]]:
    """All spans of a text (code points, end exclusive) by start, then kind."""
    text = text or ""
    assigns = "=" in text or ":" in text
    spans = [("assign", m.start(), m.end(), 1.0) for m in ASSIGN.finditer(text if assigns else "") if len(m[2]) >= 6]
    spans += [("access", m.start(), m.end(), 1.0) for m in ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end(), 1.0) for m in HEX.finditer(text)]
    spans += [("literal", s, e, score) for s, e, score in assigned_literals(text if assigns else "") if score >= least_score]
    if "earer" in text:
        known = {(s, e) for kind, s, e, _ in spans if kind == "literal"}
        spans += [("literal", *m.span(1), 1.0) for m in BEARER.finditer(text) if m.span(1) not in known]
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def secret_spans(text: Column, *, least_score: float = 0.6) -> Column:
    """Array of the secrets found in ``text``: kind, start, end (code points, end
    exclusive) and score.

    ``assign``, ``access`` and ``hex`` are fixed patterns; ``literal`` marks values
    that an assignment, directly or through other names, gives to a sensitive name
    with a score of at least ``least_score``, and bearer tokens.  NULL and empty texts have none.
    """
    return text_column(text, FOUND, lambda: lambda value: (scan(value, least_score),))["spans"]


def mask(text: str | None, least_score: float, mark: str) -> str | None:
    """``text`` with each run of overlapping secrets replaced by ``mark``."""
    if text is None:
        return None
    out, at = [], 0
    for _, start, end, _ in scan(text, least_score):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, *, least_score: float = 0.6, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark`` and, where the
    table has it, ``n_chars`` counted anew.  No document is dropped."""
    schema = StructType([StructField("text", StringType())])
    masked = text_column(F.col("text"), schema, lambda: lambda value: (mask(value, least_score, mark),))
    out = docs.withColumn("text", masked["text"])
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
