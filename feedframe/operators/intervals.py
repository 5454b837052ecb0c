"""Questions about many intervals at once, without pairing them with the rows that ask."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedframe.operators.ordered import running_aggregate


def with_open_count(rows: DataFrame, at: str, starts: DataFrame, ends: DataFrame, out: str) -> DataFrame:
    """Add to each row how many intervals are open at its value ``at``, both ends included.

    ``starts`` and ``ends`` hold the intervals' first and last values in a column of the same name ``at``, in any order.
    The count is a running total: one more at each start, one less behind each end. So its cost does not depend on how
    long the intervals are or how many overlap. All three tables are read more than once: write expensive ones first.
    """
    steps = starts.select(at, F.lit(0).alias("__phase"), F.lit(1).alias("__change"))
    steps = steps.union(ends.select(at, F.lit(2).alias("__phase"), F.lit(-1).alias("__change")))
    asked = rows.withColumns({"__phase": F.lit(1), "__change": F.lit(0)})
    counted = running_aggregate(asked.unionByName(steps, allowMissingColumns=True), [], [at, "__phase"], {out: "__change"})
    return counted.where("__phase = 1").select(*rows.columns, out)
