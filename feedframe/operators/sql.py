"""SQL over named DataFrames, and stored queries with bound parameters.

Parameters are bound by Spark (``:name`` markers, ``IDENTIFIER(:name)`` for names), never pasted into the text, so
a value holding a quote is just a value. Stored queries written with the older ``'{name}'`` placeholder are read
as ``:name``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_PLACEHOLDER = re.compile(r"'\{(\w+)\}'|\{(\w+)\}")


def run_sql(spark: SparkSession, text: str, tables: Mapping[str, DataFrame], params: Mapping | None = None) -> DataFrame:
    """Run SQL where each name in ``tables`` refers to its DataFrame (no session view is registered)."""
    return spark.sql(text, args=dict(params) if params else None, **dict(tables))


def bind_placeholders(text: str) -> str:
    """Turn ``'{name}'`` and ``{name}`` placeholders into ``:name`` parameter markers."""
    return _PLACEHOLDER.sub(lambda m: ":" + (m.group(1) or m.group(2)), text)


def run_sql_file(
    spark: SparkSession, path: str, params: Mapping, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a stored query from a file (local, or any file system Spark reads) with named parameters bound."""
    return run_stored_query(spark, read_query_text(spark, path), params, tables)


def read_query_text(spark: SparkSession, path: str) -> str:
    """The text of a stored query: a driver-local file directly, any other path through Spark's text reader."""
    if "://" not in path and not path.startswith("file:"):
        with open(path, encoding="utf-8") as fh:
            return fh.read()
    return spark.read.text(path, wholetext=True).first()[0]


def run_stored_query(spark: SparkSession, text: str, params: Mapping, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Bind the parameters of stored query text and run it over named DataFrames.

    Each table name in the text refers to the DataFrame given under that name; no session view is registered.
    """
    bound = bind_placeholders(text).strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    named = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    query = f"WITH {named} SELECT * FROM (\n{bound}\n)" if tables else bound
    return spark.sql(query, args=dict(params), **dict(tables))
