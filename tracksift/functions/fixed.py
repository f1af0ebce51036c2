"""Exact fixed-point parsing of decimal text, for bit-sliced indexing."""

from __future__ import annotations

from decimal import ROUND_DOWN, Decimal, InvalidOperation

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for 20 integer digits and 18 fractional digits.
PARSE_TYPE = "decimal(38,18)"


def fixed_point(col: Column | str, scale: int) -> Column:
    """Trim, parse as a decimal and multiply by ``scale`` in exact decimal
    arithmetic, truncating toward zero to a bigint ('0.29' x 100 gives 29, where
    binary floating point would give 28).  NULL or unparsable text gives NULL; a
    number that doesn't fit a bigint is an error."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.trim(c.cast("string")).try_cast(PARSE_TYPE)
    factor = F.lit(int(scale)).cast(f"decimal({len(str(int(scale)))},0)")
    # Apart, both products keep all their digits.
    fraction = parsed % F.lit(1).cast("decimal(1,0)")
    whole = (parsed - fraction).cast("decimal(20,0)")
    return (whole * factor).cast("bigint") + (fraction * factor).cast("bigint")


def scale_constant(value, scale: int) -> int:
    """A query constant scaled exactly like the cells (truncated toward zero)."""
    try:
        d = Decimal(str(value).strip())
    except InvalidOperation as exc:
        raise ValueError(f"not a decimal constant: {value!r}") from exc
    return int((d * Decimal(int(scale))).to_integral_value(rounding=ROUND_DOWN))
