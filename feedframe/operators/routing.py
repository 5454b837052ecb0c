"""Mixed-record loads driven by a control-file description.

A control description is an ordered list of :class:`ControlTable`: each names a table, a load condition on a slice
of the line, inclusive ``start:end`` position fields and constant fields. Every line goes to the **first** table
whose condition accepts it; lines no table accepts are set aside. Each table numbers its accepted lines from 1 in
arrival order (file name, then line position).

Numbering uses :func:`feedframe.operators.ordered.running_aggregate`, so a table that receives nearly every line is
still numbered by many tasks rather than one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedframe.functions.text import clean_field
from feedframe.operators.ordered import running_aggregate

# Free-text description fields of the ledger layout: they lose newlines rather than NULs at their ends.
NEWLINE_STRIPPED_FIELDS = ("DESC1", "DESC2", "DESC2_PART1", "DESC2_PART2", "DESC2_PART3", "DESC2_PART4")


@dataclass(frozen=True)
class Condition:
    """Accept a line when its cleaned ``start:end`` slice is (or, negated, is not) one of ``values``.

    A first value of ``-1`` is a wildcard that accepts every non-empty line, negated or not; an empty line is
    accepted only by a negated test.
    """

    start: int
    end: int
    values: tuple[str, ...]
    negate: bool = False


@dataclass(frozen=True)
class PositionField:
    name: str
    start: int
    end: int
    strip_newlines: bool | None = None

    @property
    def newline_mode(self) -> bool:
        if self.strip_newlines is None:
            return self.name.upper() in NEWLINE_STRIPPED_FIELDS
        return self.strip_newlines


@dataclass(frozen=True)
class ControlTable:
    """One table of a control file. ``date_format`` tags rows with a declared date mask after ``date_field``."""

    name: str
    condition: Condition | None
    fields: tuple[PositionField, ...]
    constants: Mapping[str, str] = field(default_factory=dict)
    date_field: str | None = None
    date_format: str | None = None


def extract_position(line: Column, f: PositionField) -> Column:
    """Inclusive ``start:end`` slice, cleaned: NULs (or newlines) off both ends, then trailing whitespace."""
    return clean_field(F.substring(line, f.start, f.end - f.start + 1), strip_newlines=f.newline_mode)


def accepts(line: Column, cond: Condition | None) -> Column:
    """The control-file load test for one table (a missing condition accepts every non-empty line)."""
    non_empty = F.length(line) > 0
    if cond is None:
        return non_empty
    if cond.values and cond.values[0] == "-1":
        return F.lit(True) if cond.negate else non_empty
    piece = clean_field(F.substring(line, cond.start, cond.end - cond.start + 1))
    hit = piece.isin(*cond.values)
    if cond.negate:
        return ~non_empty | ~hit
    return non_empty & hit


def filter_by_position(
    df: DataFrame, start: int, end: int, values: Sequence[str], negate: bool = False, col: str = "value"
) -> DataFrame:
    """Keep lines whose cleaned ``start:end`` slice is (or, negated, is not) in ``values`` (``-1`` matches all)."""
    return df.filter(accepts(F.col(col), Condition(start, end, tuple(values), negate)))


def tag_date_format(df: DataFrame, field: str, mask: str, out: str = "DATE_FORMAT") -> DataFrame:
    """Add the declared date mask as a column placed right after ``field``."""
    cols = []
    for c in df.columns:
        cols.append(F.col(c))
        if c == field:
            cols.append(F.lit(mask).alias(out))
    return df.select(*cols)


def route_records(df: DataFrame, tables: Sequence[ControlTable], col: str = "value", out: str = "table_name") -> DataFrame:
    """Tag each line with the first table that accepts it, NULL when none does."""
    line = F.col(col)
    tag = F.lit(None).cast("string")
    for t in reversed(list(tables)):
        tag = F.when(accepts(line, t.condition), F.lit(t.name)).otherwise(tag)
    return df.withColumn(out, tag)


def extract_positions(df: DataFrame, fields: Sequence[PositionField], col: str = "value") -> DataFrame:
    """Append one cleaned text column per position field."""
    line = F.col(col)
    return df.select("*", *[extract_position(line, f).alias(f.name) for f in fields])


def add_constants(df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """Add fixed-value text fields to every record."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()}) if values else df


def number_records(
    df: DataFrame, by: Sequence[str] = ("table_name",), order: Sequence[str] = ("file_name", "line_no"), out: str = "row_num"
) -> DataFrame:
    """Number rows from 1 within each ``by`` group in arrival order (file name, then line position)."""
    return running_aggregate(df, list(by), [F.col(c) for c in order], count_as=out)


@dataclass
class ControlLoad:
    """Result of a control-file load: one DataFrame per table, plus the lines no table accepted."""

    tables: dict[str, DataFrame]
    unmatched: DataFrame


def load_control_feed(
    lines: DataFrame, tables: Sequence[ControlTable], col: str = "value", staging: str | None = None
) -> ControlLoad:
    """Route mixed-record lines to their tables, cut each table's fields and number its rows.

    Each table's rows are ``row_num``, ``file_name``, ``line_no``, then its fields in order (a declared date mask
    follows its date field as ``DATE_FORMAT``), then constants. All fields stay text, as the control file loads
    them. With ``staging``, the routed and numbered lines are written there once and every table is cut from
    that written copy, so writing all tables routes and numbers the lines only once.
    """
    routed = route_records(lines, tables, col)
    numbered = number_records(routed.filter(F.col("table_name").isNotNull()).select("file_name", "line_no", col, "table_name"))
    if staging:
        numbered.write.mode("errorifexists").parquet(staging)
        numbered = lines.sparkSession.read.parquet(staging)
    line = F.col(col)
    out: dict[str, DataFrame] = {}
    for t in tables:
        cols: list[Column] = []
        for f in t.fields:
            cols.append(extract_position(line, f).alias(f.name))
            if t.date_field and f.name == t.date_field and t.date_format:
                cols.append(F.lit(t.date_format).alias("DATE_FORMAT"))
        cols += [F.lit(v).alias(k) for k, v in t.constants.items()]
        out[t.name] = numbered.filter(F.col("table_name") == t.name).select("row_num", "file_name", "line_no", *cols)
    unmatched = routed.filter(F.col("table_name").isNull()).drop("table_name")
    return ControlLoad(out, unmatched)


def record_lengths(routed: DataFrame, col: str = "value") -> DataFrame:
    """Per table, the length in characters of its first accepted line in arrival order."""
    return (
        routed.filter(F.col("table_name").isNotNull())
        .groupBy("table_name")
        .agg(F.min_by(F.length(col), F.struct("file_name", "line_no")).cast("int").alias("record_length"))
    )


def control_record_counts(lines: DataFrame, control_tag: str = "9", col: str = "value") -> DataFrame:
    """Per file, how many control records it carries and whether that is exactly one (a count, not a checksum)."""
    return (
        lines.groupBy("file_name")
        .agg(F.count_if(F.substring(col, 1, 1) == control_tag).cast("long").alias("control_records"))
        .withColumn("has_one_control", F.col("control_records") == 1)
    )


def check_control_record(control_table: DataFrame) -> DataFrame:
    """One row: whether a loaded control table holds exactly one record (a count check, not a checksum)."""
    return control_table.agg((F.count(F.lit(1)) == 1).alias("has_one_control"))


def split_control_detail(load: ControlLoad, control: str, detail: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The control table and one detail table (the named one, or the first other table)."""
    others = [n for n in load.tables if n != control]
    name = detail or (others[0] if others else control)
    return load.tables[control], load.tables[name]
