"""Running aggregates and ranks over ordered groups, without putting a whole group in one task.

A plain ``Window.partitionBy(g).orderBy(o)`` sends every row of a group to one task, and a window with no
``partitionBy`` sends the whole table to one task. With one hot group holding a large share of the rows that task
becomes the job. The operators here split the ordered sequence instead:

1. Sample the (group, order) keys once and fix ``buckets - 1`` split points as literals. The sample is a bounded
   top-k on a random column, so at most ``buckets * per_bucket`` keys reach the driver.
2. Give every row its bucket by a binary search over the sorted split points (log2(buckets) struct comparisons
   per row, all inside code generation). Equal keys always share a bucket, and NULLs sort first.
3. Run the window inside each (bucket, group): one shuffle of the data, split evenly even for a hot group.
4. Total each (bucket, group), a table of at most ``buckets + groups`` rows, and add the totals of earlier buckets
   with a second window over that small table, partitioned by group (a group spans at most ``buckets`` rows there).
5. Join the offsets back on (bucket, group). The big side is already hash-partitioned on those keys, so only the
   small offset table moves.

Ties (RANGE frames, ranks) are handled by first aggregating to distinct (group, order) values, which the map-side
partial aggregation shrinks before any shuffle, then running over those and joining back on the value. Their split
points are sampled from the raw rows (a pruned scan), so the aggregate itself is computed only once.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedframe.functions.columns import as_col, group_key
from feedframe.session import shuffle_partitions



def default_buckets(df: DataFrame) -> int:
    """Buckets follow the session's shuffle width."""
    return max(1, shuffle_partitions(df.sparkSession))


def estimated_rows(df: DataFrame) -> float | None:
    """The optimizer's row estimate for ``df``: its row count when known, else its size over the row width."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        if stats.rowCount().isDefined():
            return float(str(stats.rowCount().get()))
        size = float(str(stats.sizeInBytes()))
        if size >= float(df.sparkSession.conf.get("spark.sql.defaultSizeInBytes", str(2**63 - 1))) / 2:
            return None  # the optimizer does not know this plan's size
        return size / max(1, int(df._jdf.schema().defaultSize()))
    except Exception:
        return None


def sample_split_points(
    df: DataFrame, keys: Sequence[Column], buckets: int, per_bucket: int = 16, seed: int = 7
) -> list[tuple]:
    """Up to ``buckets - 1`` distinct split tuples, sorted, from a bounded uniform sample of ``keys``.

    Rows are first thinned by a Bernoulli filter sized from the optimizer's row estimate to about four times the
    wanted sample, so the per-task top-k that picks the final sample merges a bounded number of rows however
    large the table is. Values travel as text and are cast back to the key types, so no precision or time zone
    is lost.
    """
    if buckets <= 1:
        return []
    wanted = buckets * per_bucket
    named = [as_col(k).alias(f"__k{i}") for i, k in enumerate(keys)]
    probe = df.select(*named)
    types = [f.dataType for f in probe.schema.fields]
    texts = [
        (F.col(f"__k{i}") if isinstance(t, T.StringType) else F.col(f"__k{i}").cast("string")).alias(f"__t{i}")
        for i, t in enumerate(types)
    ]
    rows_estimate = estimated_rows(df)
    fraction = 4.0 * wanted / rows_estimate if rows_estimate else 1.0
    while True:
        thinned = probe.where(F.rand(seed + 1) < F.lit(fraction)) if fraction < 1.0 else probe
        sample = (
            thinned.withColumn("__r", F.rand(seed))
            .orderBy("__r")
            .limit(wanted)
            .orderBy(*[F.col(f"__k{i}").asc_nulls_first() for i in range(len(types))])
            .select(*texts)
        )
        rows = [tuple(r) for r in sample.collect()]
        # An overestimated row count thins too much: retry with a larger fraction, still bounded per task.
        if fraction >= 1.0 or len(rows) >= wanted // 2:
            break
        fraction = min(1.0, fraction * 16)
    if not rows:
        return []
    points: list[tuple] = []
    for j in range(1, buckets):
        cand = rows[(j * len(rows)) // buckets]
        if not points or points[-1] != cand:
            points.append(cand)
    return _with_types(points, types)


def _with_types(points: list[tuple], types: list[T.DataType]) -> list[tuple]:
    return [tuple((v, t) for v, t in zip(p, types)) for p in points]


def _key_struct(keys: Sequence[Column]) -> Column:
    return F.struct(*[as_col(k).alias(f"k{i}") for i, k in enumerate(keys)])


def _point_literals(split_points: Sequence[tuple]) -> list[Column]:
    return [F.struct(*[F.lit(v).cast(t).alias(f"k{i}") for i, (v, t) in enumerate(p)]) for p in split_points]


def range_bucket(keys: Sequence[Column], split_points: Sequence[tuple]) -> Column:
    """Bucket number = how many split points sort strictly before the key tuple (NULLs first).

    One balanced ``CASE`` tree: right for a few dozen split points. :func:`with_range_bucket` scales to thousands.
    """
    if not split_points:
        return F.lit(0)
    key = _key_struct(keys)
    lits = _point_literals(split_points)

    def tree(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key > lits[mid], tree(mid + 1, hi)).otherwise(tree(lo, mid))

    return tree(0, len(lits))


def _points_array(split_points: Sequence[tuple]) -> Column:
    """All split points as one array literal: a JSON text parsed once (constant-folded), cast to the key types."""
    types = [t for _, t in split_points[0]]
    text_type = T.ArrayType(T.StructType([T.StructField(f"k{i}", T.StringType()) for i in range(len(types))]))
    typed_type = T.ArrayType(T.StructType([T.StructField(f"k{i}", t) for i, t in enumerate(types)]))
    doc = json.dumps([{f"k{i}": v for i, (v, _) in enumerate(p)} for p in split_points])
    return F.from_json(F.lit(doc), text_type).cast(typed_type)


# Up to this many split points a single CASE tree is used; beyond it, a binary search over one array literal.
TREE_POINTS = 63


def with_range_bucket(df: DataFrame, keys: Sequence[Column], split_points: Sequence[tuple], out: str) -> DataFrame:
    """Add the range bucket of ``keys`` as column ``out``.

    Beyond a few dozen split points the bucket is found by a branch-free binary search: one projection per halving
    step compares the key with one element of a single sorted array literal, so the plan and generated code grow
    with log2(buckets) instead of with the number of buckets.
    """
    if len(split_points) <= TREE_POINTS:
        return df.withColumn(out, range_bucket(keys, split_points))
    bounds = _points_array(split_points)
    staged = df.withColumn("__key", _key_struct(keys)).withColumn(out, F.lit(0))
    step = 1 << (len(split_points).bit_length() - 1)
    while step >= 1:
        probe = F.get(bounds, F.col(out) + (step - 1))
        staged = staged.withColumn(out, F.when(probe < F.col("__key"), F.col(out) + step).otherwise(F.col(out)))
        step //= 2
    return staged.drop("__key")


def running_aggregate(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column | str] | None = None,
    *,
    count_as: str | None = None,
    totals: bool = False,
    buckets: int | None = None,
    split_points: Sequence[tuple] | None = None,
) -> DataFrame:
    """Append ROWS-frame running aggregates within each ``by`` group, in ascending ``order`` (NULLs first).

    ``sums`` maps an output name to a numeric expression: the output is the sum over the group's rows up to and
    including this one, skipping NULLs, and NULL until the first non-NULL value. ``count_as`` names a 1-based
    position. With ``totals`` every output also gets ``<name>_total``, the whole group's value.

    Ties in ``order`` fall in an arbitrary but consistent order, as in a ROWS frame; give a unique tie-breaker
    for a deterministic position. NULL group keys form one group.
    """
    sums = dict(sums or {})
    order_cols = [as_col(o) for o in order]
    keys = [F.col(c) for c in by] + order_cols
    n_buckets = buckets if buckets is not None else default_buckets(df)
    points = split_points if split_points is not None else sample_split_points(df, keys, n_buckets)

    base = with_range_bucket(df.withColumn("__g", group_key(by)), keys, points, "__b")
    vals = {name: as_col(expr) for name, expr in sums.items()}
    for name, expr in vals.items():
        base = base.withColumn(f"__v_{name}", expr)

    w_local = (
        Window.partitionBy("__b", "__g")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = base.select(
        "*",
        *[F.sum(f"__v_{n}").over(w_local).alias(f"__s_{n}") for n in vals],
        F.row_number().over(Window.partitionBy("__b", "__g").orderBy(*order_cols)).alias("__pos"),
    )

    bucket_totals = base.groupBy("__b", "__g").agg(
        *[F.sum(f"__v_{n}").alias(f"__t_{n}") for n in vals], F.count(F.lit(1)).alias("__tn")
    )
    w_before = Window.partitionBy("__g").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    w_group = Window.partitionBy("__g")
    offsets = bucket_totals.select(
        "__b",
        "__g",
        *[F.sum(f"__t_{n}").over(w_before).alias(f"__o_{n}") for n in vals],
        F.coalesce(F.sum("__tn").over(w_before), F.lit(0)).alias("__on"),
        *(
            [F.sum(f"__t_{n}").over(w_group).alias(f"__all_{n}") for n in vals]
            + [F.sum("__tn").over(w_group).alias("__alln")]
            if totals
            else []
        ),
    )

    out = local.join(offsets, ["__b", "__g"], "inner")
    extra = []
    for n in vals:
        s, o = F.col(f"__s_{n}"), F.col(f"__o_{n}")
        extra.append(F.coalesce(s + o, s, o).alias(n))
        if totals:
            extra.append(F.col(f"__all_{n}").alias(f"{n}_total"))
    if count_as:
        extra.append((F.col("__pos") + F.col("__on")).cast("long").alias(count_as))
        if totals:
            extra.append(F.col("__alln").cast("long").alias(f"{count_as}_total"))
    return out.select(*[F.col(c) for c in df.columns], *extra)


def value_ranks(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Per-row rank statistics of the ``order`` value within its ``by`` group, ties sharing.

    Adds ``rank`` (1 + rows strictly before), ``dense_rank`` (1 + distinct values strictly before),
    ``cume_dist`` (rows at or before / group rows), ``percent_rank`` ((rank - 1) / (rows - 1), 0 for one row) and
    ``group_rows``. Order is ascending with NULLs first; NULLs equal each other.
    """
    distinct = df.groupBy(*by, *order).agg(F.count(F.lit(1)).alias("__cnt"))
    keys = [F.col(c) for c in [*by, *order]]
    points = sample_split_points(df, keys, buckets if buckets is not None else default_buckets(df))
    run = running_aggregate(
        distinct,
        by,
        [F.col(c) for c in order],
        {"__le": F.col("__cnt")},
        count_as="__dense",
        totals=True,
        split_points=points,
    )
    stats = run.select(
        group_key(list(by) + list(order)).alias("__vk"),
        (F.col("__le") - F.col("__cnt") + 1).alias("rank"),
        F.col("__dense").alias("dense_rank"),
        (F.col("__le") / F.col("__le_total")).alias("cume_dist"),
        F.when(F.col("__le_total") <= 1, F.lit(0.0))
        .otherwise((F.col("__le") - F.col("__cnt")) / (F.col("__le_total") - 1))
        .alias("percent_rank"),
        F.col("__le_total").cast("long").alias("group_rows"),
    )
    keyed = df.withColumn("__vk", group_key(list(by) + list(order)))
    return keyed.join(stats, "__vk", "inner").drop("__vk")


def ntile_of(position: Column, group_rows: Column, n: int) -> Column:
    """The ``ntile(n)`` bucket of a 1-based position: near-equal tiles, the larger ones first."""
    size = F.floor(group_rows / n)
    rem = group_rows - size * n
    big = rem * (size + 1)
    return (
        F.when(position <= big, F.floor((position - 1) / (size + 1)) + 1)
        .otherwise(rem + F.floor((position - 1 - big) / F.greatest(size, F.lit(1))) + 1)
        .cast("int")
    )
