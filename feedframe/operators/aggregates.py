"""Aggregates and checks: counts in one pass, count gates, per-key maxima, partition profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedframe.functions.columns import as_predicate


def count_rows(df: DataFrame, predicate: Column | str | None = None, total: str = "total_rows", matching: str = "matching_rows") -> DataFrame:
    """One row: all rows, and those for which ``predicate`` is true, in a single pass."""
    aggs = [F.count(F.lit(1)).cast("long").alias(total)]
    if predicate is not None:
        aggs.append(F.count_if(as_predicate(predicate)).cast("long").alias(matching))
    return df.agg(*aggs)


def rows_digest(df: DataFrame) -> tuple:
    """The number of rows and a sum of their hashes: equal for tables with the same rows in any order."""
    values = [F.col(f"`{c}`") for c in df.columns]
    hashes = F.xxhash64(*values, *[v.isNull() for v in values]).cast("decimal(38,0)")
    return tuple(df.agg(F.count(F.lit(1)), F.sum(hashes)).first())


def count_gate(df: DataFrame, predicate: Column | str | None = None) -> DataFrame:
    """Always one row ``(rec_count, stat)``: ``FAIL`` when no row matches, else ``PASS``."""
    rows = df if predicate is None else df.filter(as_predicate(predicate))
    return rows.agg(F.count(F.lit(1)).cast("long").alias("rec_count")).withColumn(
        "stat", F.when(F.col("rec_count") == 0, F.lit("FAIL")).otherwise(F.lit("PASS"))
    )


def max_per_key(df: DataFrame, by: Sequence[str], cols: dict[str, str]) -> DataFrame:
    """Per key, the maximum of each ``source -> output`` column."""
    return df.groupBy(*by).agg(*[F.max(src).alias(out) for src, out in cols.items()])


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per partition (empty partitions do not appear)."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


def sort_rows(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.orderBy(*keys)


def limit_rows(df: DataFrame, n: int, order: Sequence[Column | str] = ()) -> DataFrame:
    """Keep ``n`` rows: the first in ``order`` (a per-task top-k, then one merge), or arbitrary ones."""
    return df.orderBy(*order).limit(n) if order else df.limit(n)
