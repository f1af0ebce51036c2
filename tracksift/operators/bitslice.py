"""Bit-sliced indexes over a numeric column (O'Neil and Quass, SIGMOD 1997).

Cells are parsed exactly into scaled integers (see ``functions.fixed``); the
smallest becomes ``offset`` and every present row stores ``value - offset`` in
``n_bits`` binary digits.  The index table is
``(slice, word_id, bits, offset, n_bits)``: slice -1 is the row set of present
rows (NULL or unparsable cells are absent), slice i the present rows whose stored
value has digit i set.

Queries work on whole 64-row words: a comparison with a constant walks the
digits from low to high with two bitwise recurrences, so its plan is a projection,
after an aggregate that gathers the slices of each word if they come apart; no row
is decoded.  Sums weight each slice's popcount by 2^i in ``decimal(38,0)``, exact
far beyond 64-bit totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksift.context import cut_lineage
from tracksift.functions.fixed import fixed_point, scale_constant
from tracksift.operators import rowset
from tracksift.sources import tables

PRESENT = -1


def _zero() -> Column:
    return F.lit(0).cast("long")


def _bit_length(v: int) -> int:
    return max(1, int(v).bit_length())


def scaled_cells(df: DataFrame, row_id: str, col: str, scale: int) -> DataFrame:
    """(row_id, scaled) for every row; scaled is NULL when the cell is not present."""
    return df.select(F.col(row_id).alias("row_id"), fixed_point(col, scale).alias("scaled"))


def _wide_words(cells: DataFrame, offset: int, n_bits: int) -> DataFrame:
    """One row per word: present and s0..s{n_bits-1}, built in one aggregate."""
    present = cells.filter(F.col("scaled").isNotNull())
    stored = (F.col("scaled") - F.lit(offset)).alias("stored")
    base = present.select(rowset.word_of("row_id").alias("word_id"), rowset.bit_of("row_id").alias("bit"), stored)
    aggs = [F.bit_or("bit").alias("present")]
    for i in range(n_bits):
        on = F.shiftright(F.col("stored"), i).bitwiseAND(F.lit(1)) == F.lit(1)
        aggs.append(F.coalesce(F.bit_or(F.when(on, F.col("bit"))), _zero()).alias(f"s{i}"))
    return base.groupBy("word_id").agg(*aggs)


def _to_long(wide: DataFrame, n_bits: int, offset: int) -> DataFrame:
    """Unpivot wide words into the (slice, word_id, bits, offset, n_bits) layout."""
    slices = [F.struct(F.lit(PRESENT).alias("slice"), F.col("present").alias("bits"))]
    slices += [F.struct(F.lit(i).alias("slice"), F.col(f"s{i}").alias("bits")) for i in range(n_bits)]
    out = wide.select("word_id", F.explode(F.array(*slices)).alias("e"))
    return (out.select(F.col("e.slice").cast("int").alias("slice"), "word_id", F.col("e.bits").alias("bits"),
                       F.lit(offset).cast("long").alias("offset"), F.lit(n_bits).cast("int").alias("n_bits"))
            .filter(F.col("bits").isNotNull() & (F.col("bits") != F.lit(0))))


def _build(df: DataFrame, row_id: str, col: str, scale: int, n_bits: int | None) -> tuple[DataFrame, int | None, int]:
    """Wide words of ``df[col]`` with their offset (None if no cell is present) and width."""
    cells = scaled_cells(df, row_id, col, scale)
    lo, hi = cells.agg(F.min("scaled"), F.max("scaled")).first()
    need = _bit_length(hi - lo) if lo is not None else 1
    if n_bits is not None and n_bits < need:
        raise ValueError(f"n_bits={n_bits} is too small: values need {need} bits")
    width = n_bits or need
    return _wide_words(cells, lo or 0, width), lo, width


def bitslice_build(df: DataFrame, row_id: str, col: str, scale: int = 1, n_bits: int | None = None) -> DataFrame:
    """Build the bit-sliced index of ``df[col]`` scaled by ``scale``.

    One small aggregate finds the minimum and maximum (index metadata); the
    slices are then built in a single grouped pass keyed by word.
    """
    words, lo, width = _build(df, row_id, col, scale, n_bits)
    return _tag(_to_long(words, width, lo or 0), None if lo is None else (lo, width))


def bitslice_words(df: DataFrame, row_id: str, col: str, scale: int = 1, n_bits: int | None = None) -> DataFrame:
    """The same index with one row per word, the layout to save for queries."""
    words, lo, width = _build(df, row_id, col, scale, n_bits)
    words = words.select("*", F.lit(lo or 0).cast("long").alias("offset"), F.lit(width).alias("n_bits"))
    return _tag(words, None if lo is None else (lo, width))


_META = "_bitslice_meta"


def _tag(index: DataFrame, meta: tuple[int, int] | None) -> DataFrame:
    """Remember the (offset, n_bits) known at build time on the DataFrame, so that
    queries on an unsaved index do not run the build just to read them."""
    setattr(index, _META, ("known", meta))
    return index


def index_meta(index: DataFrame) -> tuple[int, int] | None:
    """(offset, n_bits) of an index, or None for an empty one.  Known from the
    build when the index was built in this session; otherwise one row of the
    (saved) index table is read."""
    known = getattr(index, _META, None)
    if known is not None:
        return known[1]
    row = index.select("offset", "n_bits").limit(1).collect()
    return (int(row[0][0]), int(row[0][1])) if row else None


def gather(index: DataFrame, n_bits: int) -> DataFrame:
    """The index with one row per word (present, s0..), as it is if it has that layout."""
    if "present" in index.columns:
        return index
    cols = [F.coalesce(F.bit_or(F.when(F.col("slice") == F.lit(PRESENT), F.col("bits"))), _zero()).alias("present")]
    cols += [F.coalesce(F.bit_or(F.when(F.col("slice") == F.lit(i), F.col("bits"))), _zero()).alias(f"s{i}")
             for i in range(n_bits)]
    return index.groupBy("word_id").agg(*cols)


def _compare_words(k: int, n_bits: int) -> tuple[Column, Column]:
    """Word expressions (lt, gt) of stored values against the stored constant ``k``.

    Low to high: where the constant's digit is 1, lt = ~s | lt and gt = s & gt;
    where it is 0, lt = ~s & lt and gt = s | gt.  Both are masked by present."""
    present = F.col("present")
    if k < 0:
        return _zero(), present
    if k >= (1 << n_bits):
        return present, _zero()
    lt: Column = _zero()
    gt: Column = _zero()
    for i in range(n_bits):
        s = F.col(f"s{i}")
        if (k >> i) & 1:
            lt = F.bitwise_not(s).bitwiseOR(lt)
            gt = s.bitwiseAND(gt)
        else:
            lt = F.bitwise_not(s).bitwiseAND(lt)
            gt = s.bitwiseOR(gt)
    return lt.bitwiseAND(present), gt.bitwiseAND(present)


def _rowset_rows(words: DataFrame, bits: Column) -> DataFrame:
    return words.select("word_id", bits.alias("bits")).filter(F.col("bits") != F.lit(0))


def _empty_rowset(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "word_id bigint, bits bigint")


def bitslice_range(index: DataFrame, c, scale: int = 1) -> DataFrame:
    """Rows (relation, word_id, bits) for 'lt', 'gt' and 'eq' against constant ``c``
    (scaled exactly like the cells).  Rows not present are in none of the sets."""
    meta = index_meta(index)
    if meta is None:
        return index.sparkSession.createDataFrame([], "relation string, word_id bigint, bits bigint")
    offset, n_bits = meta
    k = scale_constant(c, scale) - offset
    words = gather(index, n_bits)
    lt, gt = _compare_words(k, n_bits)
    eq = F.col("present").bitwiseAND(F.bitwise_not(lt.bitwiseOR(gt)))
    rel = F.explode(F.array(
        F.struct(F.lit("lt").alias("relation"), lt.alias("bits")),
        F.struct(F.lit("gt").alias("relation"), gt.alias("bits")),
        F.struct(F.lit("eq").alias("relation"), eq.alias("bits")),
    )).alias("r")
    return (words.select("word_id", rel)
            .select(F.col("r.relation").alias("relation"), "word_id", F.col("r.bits").alias("bits"))
            .filter(F.col("bits") != F.lit(0)))


def bitslice_compare(index: DataFrame, op: str, c, scale: int = 1, c2=None) -> DataFrame:
    """Row set of present rows with ``value op c``; op is one of lt, le, gt, ge,
    eq, ne, or between (inclusive, with upper bound ``c2``)."""
    meta = index_meta(index)
    if meta is None:
        return _empty_rowset(index.sparkSession)
    offset, n_bits = meta
    words = gather(index, n_bits)
    present = F.col("present")
    lt, gt = _compare_words(scale_constant(c, scale) - offset, n_bits)
    if op == "lt":
        bits = lt
    elif op == "gt":
        bits = gt
    elif op == "le":
        bits = present.bitwiseAND(F.bitwise_not(gt))
    elif op == "ge":
        bits = present.bitwiseAND(F.bitwise_not(lt))
    elif op == "eq":
        bits = present.bitwiseAND(F.bitwise_not(lt.bitwiseOR(gt)))
    elif op == "ne":
        bits = lt.bitwiseOR(gt)
    elif op == "between":
        if c2 is None:
            raise ValueError("between needs an upper bound")
        _, gt_hi = _compare_words(scale_constant(c2, scale) - offset, n_bits)
        bits = present.bitwiseAND(F.bitwise_not(lt)).bitwiseAND(F.bitwise_not(gt_hi))
    else:
        raise ValueError(f"unknown comparison {op!r}")
    return _rowset_rows(words, bits)


def bitslice_interval(index: DataFrame, lo, hi, scale: int = 1, lo_inclusive: bool = True,
                      hi_inclusive: bool = False) -> DataFrame:
    """Row set of present rows between ``lo`` and ``hi`` (either may be None for
    an open end), computed in one pass over the gathered words."""
    meta = index_meta(index)
    if meta is None:
        return _empty_rowset(index.sparkSession)
    offset, n_bits = meta
    words = gather(index, n_bits)
    bits = F.col("present")
    if lo is not None:
        lt, gt = _compare_words(scale_constant(lo, scale) - offset, n_bits)
        bits = bits.bitwiseAND(F.bitwise_not(lt)) if lo_inclusive else bits.bitwiseAND(gt)
    if hi is not None:
        lt, gt = _compare_words(scale_constant(hi, scale) - offset, n_bits)
        bits = bits.bitwiseAND(F.bitwise_not(gt)) if hi_inclusive else bits.bitwiseAND(lt)
    return _rowset_rows(words, bits)


def bitslice_between(index: DataFrame, lo, hi, scale: int = 1) -> DataFrame:
    """Row set of present rows with lo <= value <= hi."""
    return bitslice_compare(index, "between", lo, scale, hi)


def bitslice_filter(index: DataFrame, rows: DataFrame) -> DataFrame:
    """Restrict every slice (and the present set) to the row set ``rows``."""
    mask = rows.select("word_id", F.col("bits").alias("mask"))
    j = index.join(mask, "word_id", "inner")
    if "present" in index.columns:
        kept = [F.col(c).bitwiseAND(F.col("mask")).alias(c) if c == "present" or c[0] == "s" else F.col(c) for c in index.columns]
        return j.select(*kept).filter(F.col("present") != F.lit(0))
    return (j.select("slice", "word_id", F.col("bits").bitwiseAND(F.col("mask")).alias("bits"), "offset", "n_bits")
            .filter(F.col("bits") != F.lit(0)))


def word_totals(slices: list[str]) -> list[Column]:
    """Aggregates over words, n present rows and their exact total, from ``present``,
    ``offset`` and the digit columns ``slices`` (s0, s1, ...)."""
    n = F.coalesce(F.sum(F.bit_count("present")), _zero()).cast("long")
    total = F.coalesce(F.max("offset"), _zero()).cast("decimal(38,0)") * n.cast("decimal(38,0)")
    for name in slices:
        ones = F.coalesce(F.sum(F.bit_count(name)), _zero()).cast("decimal(38,0)")
        total = total + F.lit(1 << int(name[1:])).cast("decimal(38,0)") * ones
    return [n.alias("n"), total.cast("decimal(38,0)").alias("total")]


def bitslice_sum(index: DataFrame) -> DataFrame:
    """One row: n present rows and their exact total, in scaled units."""
    if "present" in index.columns:
        return index.agg(*word_totals([c for c in index.columns if c[0] == "s"]))
    per_slice = index.groupBy("slice").agg(F.sum(F.bit_count("bits")).cast("long").alias("cnt"),
                                           F.max("offset").alias("offset"))
    weight = rowset.shl(F.lit(1).cast("long"), F.col("slice")).cast("decimal(38,0)")
    n = F.coalesce(F.sum(F.when(F.col("slice") == F.lit(PRESENT), F.col("cnt"))), _zero())
    digits = F.coalesce(F.sum(F.when(F.col("slice") >= F.lit(0), weight * F.col("cnt").cast("decimal(38,0)"))),
                        F.lit(0).cast("decimal(38,0)"))
    offset = F.coalesce(F.max("offset"), _zero()).cast("decimal(38,0)")
    total = (digits + offset * n.cast("decimal(38,0)")).cast("decimal(38,0)")
    return per_slice.agg(n.alias("n"), total.alias("total"))


def save_index(index: DataFrame, path: str) -> str:
    return tables.write_new_version(index, path)


def load_index(spark: SparkSession, path: str) -> DataFrame:
    return tables.read_latest(spark, path)


def _add_constant(index: DataFrame, k: int, width: int) -> DataFrame:
    """The index (slice, word_id, bits) of stored + k over ``width`` digits: a full adder
    run on all 64 rows of a word at once, masked to present rows.  It folds over an array
    of the word's slices, so the plan is as small for 60 digits as for one."""
    words = index.groupBy("word_id").agg(F.map_from_entries(F.collect_list(F.struct("slice", "bits"))).alias("slices"))
    present = F.coalesce(F.element_at("slices", F.lit(PRESENT)), _zero())
    ones = F.array(*[F.lit(-((k >> i) & 1)).cast("long") for i in range(width)])

    def add(done: Column, i: Column) -> Column:
        s, c, carry = F.coalesce(F.element_at("slices", i), _zero()), F.get(ones, i), done["carry"]
        return F.struct(s.bitwiseAND(carry).bitwiseOR(c.bitwiseAND(s.bitwiseOR(carry))).alias("carry"),
                        F.array_append(done["digits"], s.bitwiseXOR(carry).bitwiseXOR(c).bitwiseAND(present)).alias("digits"))

    start = F.struct(_zero().alias("carry"), F.array(present).alias("digits"))
    digits = F.aggregate(F.sequence(F.lit(0), F.lit(width - 1)), start, add, lambda done: done["digits"])
    return words.select("word_id", F.posexplode(digits).alias("at", "bits")).select(
        (F.col("at") + F.lit(PRESENT)).alias("slice"), "word_id", "bits")


def bitslice_append(spark: SparkSession, path: str, batch: DataFrame, row_id: str, col: str,
                    scale: int = 1) -> DataFrame:
    """Merge newly arrived rows into the saved bit-sliced index at ``path``.

    If the batch lowers the minimum, every stored value is shifted by the change
    of offset with a word-parallel adder over the slices (no row is decoded); the
    width grows as needed.  The batch's words are then ORed in and the result is
    written as the next version, with ``n_bits`` recomputed from the highest
    non-empty slice.  Applying the same batch again changes nothing.  Row ids
    must be new.
    """
    cells = scaled_cells(batch, row_id, col, scale)
    if not tables.exists(spark, path):
        built = bitslice_build(batch, row_id, col, scale)
        return spark.read.parquet(tables.write_new_version(built, path))
    old = load_index(spark, path)
    meta = index_meta(old)
    b_lo, b_hi = cells.agg(F.min("scaled"), F.max("scaled")).first()
    if meta is None:
        old_offset, old_bits = (b_lo if b_lo is not None else 0), 1
    else:
        old_offset, old_bits = meta
    new_offset = old_offset if b_lo is None else min(old_offset, b_lo)
    shift = old_offset - new_offset
    width = _bit_length(b_hi - new_offset) if b_hi is not None else 1
    if "present" in old.columns:
        old = _to_long(old, old_bits, old_offset)
    old_slices = old.select("slice", "word_id", "bits")
    if shift:
        old_slices = _add_constant(old_slices, shift, max(old_bits, _bit_length(shift)) + 1)
    new_slices = _to_long(_wide_words(cells, new_offset, width), width, new_offset).select("slice", "word_id", "bits")
    merged = old_slices.unionByName(new_slices).groupBy("slice", "word_id").agg(F.bit_or("bits").alias("bits"))
    long = merged.filter(F.col("bits") != F.lit(0)).withColumn("offset", F.lit(new_offset).cast("long"))
    staged = cut_lineage(long)
    top = staged.agg(F.max("slice")).first()[0]
    n_bits = max(1, (top + 1) if top is not None and top >= 0 else 1)
    final = staged.filter(F.col("slice") < F.lit(n_bits)).withColumn("n_bits", F.lit(n_bits).cast("int"))
    return spark.read.parquet(tables.write_new_version(final, path))
