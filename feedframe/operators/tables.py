"""Joins and table maintenance: lookups, self pairs, upsert, delete and insert.

Equi-joins are left to Spark's planner with adaptive execution: it broadcasts a side only when the
materialized size is below the broadcast threshold, and splits skewed partitions of a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedframe.functions.columns import as_predicate


def lookup_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Inner equi-join on differently named keys; the right key is dropped."""
    return left.join(right, left[left_on] == right[right_on], "inner").drop(right[right_on])


def cross_join(left: DataFrame, right: DataFrame, suffixes: tuple[str, str] = ("_1", "_2")) -> DataFrame:
    """All ordered pairs (self-pairs included when both sides are one table); every clashing name is suffixed.

    The output has ``rows(left) * rows(right)`` rows, so at least one side should be a small lookup.
    """
    clash = set(left.columns) & set(right.columns)
    l = left.select(*[F.col(c).alias(c + suffixes[0] if c in clash else c) for c in left.columns])
    r = right.select(*[F.col(c).alias(c + suffixes[1] if c in clash else c) for c in right.columns])
    return l.crossJoin(r)


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Update matched rows and insert new keys.

    For each updated column a NULL in the change never overwrites. A key with k changes gives k rows; a change
    without a target row gives one row with NULL in the other columns; NULL keys never match. Updated columns
    come last: keys, then the target's other columns, then ``cols``.

    An inner and two anti joins stand for one full outer join, since Spark can split a very common key only in those.
    Rows with a NULL key go around the joins.
    """
    t = target.select(*[F.col(c).alias(c if c in keys else f"__t_{c}") for c in target.columns])
    c = changes.select(*keys, *[F.col(x).alias(f"__c_{x}") for x in cols])
    known = reduce(and_, [F.col(k).isNotNull() for k in keys])

    def unmatched(rows: DataFrame, other: DataFrame) -> DataFrame:
        return rows.where(known).join(other.where(known).select(*keys), list(keys), "left_anti").union(rows.where(~known))

    merged = t.where(known).join(c.where(known), list(keys))
    merged = merged.unionByName(unmatched(t, c), True).unionByName(unmatched(c, t), True)
    others = [x for x in target.columns if x not in keys and x not in cols]
    return merged.select(
        *keys,
        *[F.col(f"__t_{x}").alias(x) for x in others],
        *[F.coalesce(F.col(f"__c_{x}"), F.col(f"__t_{x}")).alias(x) for x in cols],
    )


def delete_where(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Remove rows by keeping those for which ``NOT predicate`` is true.

    Rows where the predicate is NULL are removed too (a NULL test is not true); SQL ``DELETE`` keeps them. Pass a
    null-safe predicate for SQL behaviour.
    """
    return df.filter(~as_predicate(predicate))


def keep_where(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep the rows for which ``predicate`` is true; rows where it is NULL go."""
    return df.filter(as_predicate(predicate))


def insert_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """UNION ALL by column position; duplicates stay and no key is checked."""
    return df.union(rows)


def new_keys_only(changes: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Change rows whose non-NULL key matches no target row (a left anti join)."""
    cond = [changes[k].isNotNull() for k in keys]
    filtered = changes
    for c in cond:
        filtered = filtered.filter(c)
    return filtered.join(target.select(*keys), list(keys), "left_anti")
