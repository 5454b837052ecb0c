"""The first of many rules that fits each row, found through an index instead of one condition per rule.

The values that the rules' ranges cover are cut into cells. Every cell lists the rules that touch it, first rule first, and
ends at the first rule that holds for the whole cell: no later one can ever apply there. A row looks up its own cell by an
equi-join and tries the few rules listed, so neither the plan nor the work per row grows with the number of rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedframe.functions.columns import as_col

#: What a row is compared by, and the rule columns with the least value that fits and the first one beyond.
Range = tuple[Column | str, str, str]


def _at_most(bounds: Sequence, value: Column, itself: bool = True) -> Column:
    """How many of the bounds are at most ``value``, or below it without ``itself``."""
    return reduce(add, [((value >= b) if itself else (value > b)).cast("int") for b in bounds], F.lit(0))


def _cell_bounds(rules: DataFrame, ranges: Sequence[Range], cells: int) -> list[list]:
    """Up to ``cells`` bounds for each range, spread like the rules' own lower limits."""
    shares = [(i + 0.5) / cells for i in range(cells)]
    found = rules.agg(*[F.percentile_approx(low, shares).alias(f"b{i}") for i, (_, low, _) in enumerate(ranges)]).first()
    return [sorted(set(found[i] or [])) for i in range(len(ranges))]


def _rule_index(rules: DataFrame, equal: list[str], ranges: Sequence[Range], bounds: list[list], order: Sequence[str], take: Sequence[str]) -> DataFrame:
    """The rules listed for each cell (``__c0``...), as structs whose fields are numbered by their use."""
    whole = F.lit(True)
    for i, (_, low, high) in enumerate(ranges):
        low, high, edges, cell = F.col(low), F.col(high), bounds[i], f"__c{i}"
        # Cell -1 is for rows without a value: no stated limit holds for them.
        first = F.when(low.isNull() & high.isNull(), -1).when(low.isNull(), 0).otherwise(_at_most(edges, low))
        last = F.when(high.isNull(), len(edges)).otherwise(_at_most(edges, high, itself=False))
        rules = rules.withColumn(cell, F.explode(F.sequence(first, last)))
        if edges:
            known = F.array(*map(F.lit, edges))
            whole &= low.isNull() | F.coalesce(low <= F.get(known, F.col(cell) - 1), F.lit(False))
            whole &= high.isNull() | F.coalesce(high >= F.get(known, F.col(cell)), F.lit(False))
        else:
            whole &= low.isNull() & high.isNull()
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)] + [F.col(c).alias(f"t{i}") for i, c in enumerate(take)]
    limits = [F.col(c).alias(f"{side}{i}") for i, (_, *both) in enumerate(ranges) for side, c in zip(("low", "high"), both, strict=True)]
    cells = [f"__c{i}" for i in range(len(ranges))]
    listed = rules.groupBy(*equal, *cells).agg(F.sort_array(F.collect_list(F.struct(*fields, *limits, whole.alias("whole")))).alias("__rules"))
    end = F.array_position(F.transform("__rules", lambda r: r["whole"]), True).cast("int")
    return listed.withColumn("__rules", F.when(end > 0, F.slice("__rules", 1, end)).otherwise(F.col("__rules")))


def with_first_rule(
    rows: DataFrame, rules: DataFrame, equal: tuple[str, str], ranges: Sequence[Range], order: Sequence[str], take: Sequence[str], cells: int = 16
) -> DataFrame:
    """Add the columns ``take`` of the first rule, by ``order``, that fits each row; NULL if none does.

    A rule fits if the row's column ``equal[0]`` has the value of the rule's ``equal[1]``, and every value of ``ranges`` lies
    from the lower limit to below the upper one. A NULL in a rule states no condition, while a NULL in a row meets none that
    is stated. ``order`` must not be NULL and should end with a unique column. All rules of one cell lie in one row, so
    ``cells`` should grow with the number of rules.
    """
    proper = rules.where(reduce(and_, [F.coalesce(F.col(low) < F.col(high), F.lit(True)) for _, low, high in ranges]))
    bounds = _cell_bounds(proper, ranges, cells)
    columns = rows.columns
    for i, (value, _, _) in enumerate(ranges):
        value = as_col(value)
        rows = rows.withColumn(f"__v{i}", value).withColumn(f"__c{i}", F.when(value.isNull(), -1).otherwise(_at_most(bounds[i], value)))

    def fits(rule: Column) -> Column:
        checks = [
            (rule[f"low{i}"].isNull() | F.coalesce(F.col(f"__v{i}") >= rule[f"low{i}"], F.lit(False)))
            & (rule[f"high{i}"].isNull() | F.coalesce(F.col(f"__v{i}") < rule[f"high{i}"], F.lit(False)))
            for i in range(len(ranges))
        ]
        return reduce(and_, checks)

    here, there = equal
    joined = [f"__c{i}" for i in range(len(ranges))]
    named = _rule_index(proper.where(F.col(there).isNotNull()).withColumn("__key", F.col(there)), ["__key"], ranges, bounds, order, take)
    others = _rule_index(proper.where(F.col(there).isNull()), [], ranges, bounds, order, take)
    rows = rows.withColumn("__key", F.col(here))
    for name, index, on in (("__named", named, ["__key", *joined]), ("__other", others, joined)):
        rows = rows.join(index, on, "left").withColumn(name, F.get(F.filter("__rules", fits), F.lit(0))).drop("__rules")
    best = F.least("__named", "__other")  # the first by order; a missing one does not count
    return rows.withColumn("__best", best).select(*columns, *[F.col(f"__best.t{i}").alias(c) for i, c in enumerate(take)])
