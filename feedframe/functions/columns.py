"""Small Column utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(col) if isinstance(col, str) else col


def as_predicate(pred: Column | str) -> Column:
    """Accept a Column predicate or SQL predicate text."""
    return F.expr(pred) if isinstance(pred, str) else pred


def group_key(cols: Iterable[str]) -> Column:
    """One non-NULL struct key for a list of grouping columns.

    Structs compare and hash field by field with NULL equal to NULL, so joining on this key is null-safe while
    still being a plain equi-join that can reuse an existing hash partitioning.
    """
    cols = list(cols)
    if not cols:
        return F.struct(F.lit(0).alias("all"))
    return F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(cols)])


def text_of(col: Column | str) -> Column:
    """A value as text: integers as plain digits, decimals without exponent, dates as yyyy-MM-dd."""
    return as_col(col).cast("string")


def is_json_object(text: Column | str) -> Column:
    """Whether the text is one valid JSON object: no single quotes, nothing cut off, no text after it. NULL: false."""
    c = as_col(text)
    options = {"columnNameOfCorruptRecord": "_bad", "allowSingleQuotes": "false"}
    strict = F.from_json(c, "_unused_ string, _bad string", options)
    one_value = F.coalesce(F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))), F.lit(0)) == 1
    return one_value & strict.isNotNull() & strict["_bad"].isNull()
