"""JSON documents of unknown structure: every value with its place, and one type for each field over all documents."""

from __future__ import annotations

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUE = "struct<path: string, column_name: string, kind: string, text_value: string, number_value: double>"
VALUES = pa.list_(pa.struct([(c, pa.string()) for c in ("path", "column_name", "kind", "text_value")] + [("number_value", pa.float64())]))
#: Documents whose values are Python objects at the same time, which take many times the memory of the text.
DOCUMENTS_AT_ONCE = 100


def _whole(digits: str) -> int | float:
    """A number written without fraction or exponent: beyond 64 bits it is a double."""
    number = int(digits) if len(digits) <= 20 else float(digits)
    return number if -(2**63) <= number < 2**63 else float(digits)


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _valid(text: str) -> str:
    return text.encode("utf-8", "replace").decode()  # half of an escaped surrogate pair is no character


def document_values(body: str | None) -> list[dict] | None:
    """The texts, numbers and booleans in a document; None if it is not as a whole one JSON object.

    A document nested deeper than Python's parser can go counts as not valid. Of a repeated field the last value counts.
    """
    try:
        document = json.loads(body or "", parse_int=_whole, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    if not isinstance(document, dict):
        return None
    found, ahead = [], [("", "", document)]
    while ahead:
        path, name, value = ahead.pop()
        if isinstance(value, dict):
            ahead += [(f"{path}/{k.replace('~', '~0').replace('/', '~1')}", f"{name}_{k}" if path else k, v) for k, v in value.items()]
        elif isinstance(value, list):
            ahead += [(f"{path}/{i}", name, v) for i, v in enumerate(value)]
        elif value is not None:
            number = None if isinstance(value, (str, bool)) else float(value)
            text = _valid(value) if isinstance(value, str) else json.dumps(value) if isinstance(value, bool) else None
            kind = {str: "string", bool: "boolean", int: "bigint", float: "double"}[type(value)]
            found.append({"path": _valid(path), "column_name": _valid(name), "kind": kind, "text_value": text, "number_value": number})
    return found


def values_of_all(bodies: pa.Array) -> pa.Array:
    """:func:`document_values` of each text, turned into Arrow a few documents at a time."""
    starts = range(0, len(bodies), DOCUMENTS_AT_ONCE)
    found = [pa.array([document_values(x) for x in bodies.slice(i, DOCUMENTS_AT_ONCE).to_pylist()], VALUES) for i in starts]
    return pa.concat_arrays(found) if found else pa.array([], VALUES)


def json_values(body: Column | str) -> Column:
    """:func:`document_values` of a text column, as an array."""

    @F.arrow_udf(f"array<{VALUE}>")
    def values(bodies: pa.Array) -> pa.Array:
        return values_of_all(bodies)

    return values(body)


def field_types(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """One ``column_type`` per group that holds for all its values: their common kind, double for numbers, else string."""
    numbers = F.bool_and(F.col("kind").isin("bigint", "double"))
    common = F.when(F.min("kind") == F.max("kind"), F.min("kind")).when(numbers, "double").otherwise("string")
    return values.groupBy(*by).agg(common.alias("column_type"))
