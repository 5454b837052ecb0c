"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedframe.operators.ordered import default_buckets, running_aggregate, sample_split_points


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, shares: Mapping[str, tuple[int, int]]) -> DataFrame:
    """One row per group: for each ``name -> (n, m)`` the smallest value with at least n/m of the group's values at or below it.

    NULL values do not count; a group with no others gives no row. Equal values are counted where they are read, and the
    distinct ones are dealt to range buckets, so a group that holds most rows is spread over all tasks.
    """
    known = df.where(F.col(value).isNotNull()).select(*by, value)
    points = sample_split_points(known, [F.col(c) for c in [*by, value]], default_buckets(df))
    counted = known.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__n"))
    run = running_aggregate(counted, by, [value], {"__upto": "__n"}, totals=True, split_points=points)
    reached = {name: F.col("__upto") * m >= F.col("__upto_total") * n for name, (n, m) in shares.items()}
    return run.groupBy(*by).agg(*[F.min(F.when(enough, F.col(value))).alias(name) for name, enough in reached.items()])
