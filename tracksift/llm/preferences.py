"""Preference formatting: pairs of a chosen and a rejected conversation as one
prompt and two masked completions.

The turns that both conversations begin with are rendered once as the prompt; the
rest of each is a completion, in which only the assistant's turns are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def common_turns(chosen: Column, rejected: Column) -> Column:
    """Number of leading turns (structs of role and text) that two arrays share."""
    same = F.zip_with(chosen, rejected, lambda a, b: F.coalesce(
        a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]) & a.isNotNull() & b.isNotNull(), F.lit(False)))
    return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size(same)).cast("int")


def rendered(turns: Column) -> Column:
    """Each turn with its markers, as text."""
    return F.transform(turns, lambda t: F.concat(
        F.lit("<|"), F.coalesce(t["role"], F.lit("")), F.lit("|>\n"), F.coalesce(t["text"], F.lit("")), F.lit("\n")))


def trained_spans(turns: Column) -> Column:
    """[start, end) of the assistant's words in the joined text, in characters."""
    parts = F.transform(turns, lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.length(F.coalesce(t["text"], F.lit(""))).alias("size")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        begin = done["at"] + F.length(turn["role"]) + 5  # <| |> and the line end
        span = F.struct(begin.alias("start"), (begin + turn["size"] + 1).alias("end"))
        return F.struct((begin + turn["size"] + 1).alias("at"), F.when(
            turn["role"] == "assistant", F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(parts, start, add, lambda done: done["spans"])


def format_preferences(pairs: DataFrame, *, chosen: str = "chosen", rejected: str = "rejected",
                       keep: tuple[str, ...] = ("conv_id",)) -> DataFrame:
    """One row per pair: ``prompt``, ``chosen`` and ``rejected`` as text, with the
    spans that are trained on (``chosen_mask``, ``rejected_mask``).

    ``pairs`` holds two arrays of structs (role, text).  The prompt ends before the
    last shared turn where one conversation would otherwise have no completion, and
    never after a shared assistant turn that both end with.  NULL conversations
    count as empty, NULL roles and texts as empty text; two empty or equal
    conversations give a pair whose completions are equal.
    """
    empty = F.array().cast("array<struct<role:string,text:string>>")
    turns = pairs.select(*keep, *[
        F.coalesce(F.transform(side, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))), empty).alias(name)
        for side, name in ((chosen, "_chosen"), (rejected, "_rejected"))])
    shared = F.least(common_turns(F.col("_chosen"), F.col("_rejected")),
                     F.greatest(F.least(F.size("_chosen"), F.size("_rejected")) - 1, F.lit(0)))
    split = turns.withColumn("_shared", shared)

    def rest(side: str) -> Column:
        return F.slice(side, F.col("_shared") + 1, F.size(side))

    return split.select(
        *keep, F.col("_shared").alias("prompt_turns"),
        F.array_join(rendered(F.slice("_chosen", F.lit(1), F.col("_shared"))), "").alias("prompt"),
        F.array_join(rendered(rest("_chosen")), "").alias("chosen"), trained_spans(rest("_chosen")).alias("chosen_mask"),
        F.array_join(rendered(rest("_rejected")), "").alias("rejected"),
        trained_spans(rest("_rejected")).alias("rejected_mask"))
