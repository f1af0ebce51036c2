"""Column functions computed in Python, one Arrow batch of texts at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def text_column(text: Column, schema: StructType, start: Callable[[], Callable[[str | None], tuple]]) -> Column:
    """A struct column computed from a text column.

    ``start`` runs once per task and returns the function that maps one text (or
    None) to the struct's values; other columns of the row never leave the JVM.
    """
    def by_batch():
        one = start()
        return lambda values: map(one, values)

    return batch_column(text, schema, by_batch)


def batch_column(text: Column, schema: StructType,
                 start: Callable[[], Callable[[list[str | None]], Iterable[tuple]]]) -> Column:
    """Like ``text_column``, with a function that maps all texts of a batch at once.

    The column counts as non-deterministic only so that a later filter on it does
    not make the optimizer compute it twice.
    """
    kind = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        found = start()
        for batch in batches:
            rows = list(found(batch.to_pylist()))
            values = zip(*rows) if rows else [[]] * len(kind)
            yield pa.StructArray.from_arrays(
                [pa.array(list(v), kind.field(i).type) for i, v in enumerate(values)], fields=list(kind))

    return run.asNondeterministic()(text)


def with_fields(rows: DataFrame, found: Column, schema: StructType, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``rows`` followed by the fields of the struct ``found``.
    A kept column whose name a field also has gives way to the field."""
    taken = {f.name.lower() for f in schema}
    kept = [F.col(f"`{c}`") for c in keep if c.lower() not in taken]
    return rows.select(*kept, found.alias("found")).select(
        *[F.col(f"`{c}`") for c in keep if c.lower() not in taken], "found.*")
