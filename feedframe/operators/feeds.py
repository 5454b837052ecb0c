"""Header/detail/trailer feeds: select record types, cut fields by layout, quarantine the rest.

Input is a table of landed lines ``(file_name, line_no, value)`` (see :mod:`feedframe.sources.lines` to build it
from raw files). Every operator is one projection or filter over that table, so Spark pushes filters to the scan
and runs each record type in a single code-generated stage; no operator collects rows or loops on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedframe.functions.columns import as_col, as_predicate
from feedframe.functions.text import drop_trailing_cr, regex_literal, slice_chars, typed
from feedframe.operators.layout import Layout, layouts_from_json

LINE_KEYS = ("file_name", "line_no")


def slice_fixed(df: DataFrame, layout: Layout, col: str = "value", keep: Sequence[str] = LINE_KEYS) -> DataFrame:
    """Cut each line at 1-based (start, length) positions, with nothing trimmed, then apply declared types.

    Padding is kept (a leading space stays); the part past the end of a short line is missing, and a field that
    starts past the end is the empty string. Types that do not convert give NULL.
    """
    line = as_col(col)
    cols = [typed(slice_chars(line, f.start, f.length), f.type).alias(f.name) for f in layout.fields]
    return df.select(*[F.col(k) for k in keep], *cols)


def slice_by_layout(df: DataFrame, layout: Layout | str, col: str = "value", keep: Sequence[str] = LINE_KEYS) -> DataFrame:
    """:func:`slice_fixed` with the layout given as an object or as position-form JSON text (``To`` is a length)."""
    if isinstance(layout, str):
        layout = layouts_from_json(layout)["schema"]
    return slice_fixed(df, layout, col, keep)


def apply_width_layout(
    df: DataFrame,
    layout: Layout,
    skip: int = 1,
    col: str = "value",
    keep: Sequence[str] = LINE_KEYS,
    trim: bool = True,
) -> DataFrame:
    """Skip ``skip`` characters, then cut consecutive fields by width; trim spaces and apply declared types.

    Positions count characters, not bytes. A zero-width field, or one past the end of a short line, is the
    empty string, never NULL. Characters after the last field are ignored.
    """
    line = as_col(col)
    cols, offset = [], skip + 1
    for f in layout.fields:
        width = int(f.size or 0)
        raw = slice_chars(line, offset, width) if width > 0 else F.lit("")
        cols.append(typed(F.trim(raw) if trim else raw, f.type).alias(f.name))
        offset += width
    return df.select(*[F.col(k) for k in keep], *cols)


def apply_delimited_layout(
    df: DataFrame, layout: Layout, col: str = "value", keep: Sequence[str] = LINE_KEYS, trim: bool = True
) -> DataFrame:
    """Field *i* is token *i* of the line split on that field's own delimiter (taken literally).

    There is no quoting. An empty token is the empty string, a missing token NULL, extra tokens are ignored.
    A field whose delimiter never occurs in the line (a newline, say) holds the whole line when it is field 0.
    Tokens lose leading and trailing spaces, then declared types apply.
    """
    line = as_col(col)
    cols = []
    for i, f in enumerate(layout.fields):
        token = F.get(F.split(line, regex_literal(f.delimiter or "|")), F.lit(i))
        cols.append(typed(F.trim(token) if trim else token, f.type).alias(f.name))
    return df.select(*[F.col(k) for k in keep], *cols)


def split_record_types(df: DataFrame, predicates: Mapping[str, Column | str]) -> dict[str, DataFrame]:
    """One filtered DataFrame per record type; predicates are independent, so a line may match several."""
    return {name: df.filter(as_predicate(pred)) for name, pred in predicates.items()}


def tag_first_match(df: DataFrame, rules: Sequence[tuple[str, Column | str]], out: str = "record_type") -> DataFrame:
    """Tag each row with the name of the first rule it satisfies, or NULL when none does."""
    tag = F.lit(None).cast("string")
    for name, pred in reversed(list(rules)):
        tag = F.when(as_predicate(pred), F.lit(name)).otherwise(tag)
    return df.withColumn(out, tag)


@dataclass
class FeedTables:
    """The tables of one header/detail/trailer feed, each a lazy DataFrame."""

    header: DataFrame
    detail: DataFrame
    trailer: DataFrame
    unmatched: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"header": self.header, "detail": self.detail, "trailer": self.trailer, "unmatched": self.unmatched}


def _with_clean_line(lines: DataFrame, col: str) -> DataFrame:
    return lines.withColumn("__line", drop_trailing_cr(F.col(col)))


def unmatched_lines(lines: DataFrame, tags: Sequence[str] = ("H", "D", "T"), col: str = "value") -> DataFrame:
    """Lines that are empty or start with none of ``tags`` (case-sensitive), with a reason.

    The line as landed is returned; one trailing carriage return is ignored when testing. ``reason`` is
    ``empty`` or ``unknown_type``. Together with the tagged record types these are exactly the input rows.
    """
    clean = _with_clean_line(lines, col)
    first = F.substring("__line", 1, 1)
    return (
        clean.filter((F.col("__line") == "") | ~first.isin(*tags))
        .withColumn("reason", F.when(F.col("__line") == "", F.lit("empty")).otherwise(F.lit("unknown_type")))
        .drop("__line")
    )


def _load_feed(lines: DataFrame, layouts: Mapping[str, Layout], cut, col: str) -> FeedTables:
    clean = _with_clean_line(lines, col)
    first = F.substring("__line", 1, 1)

    def part(tag: str) -> DataFrame:
        return cut(clean.filter(first == tag), layouts[tag])

    return FeedTables(
        header=part("H"),
        detail=part("D"),
        trailer=part("T"),
        unmatched=unmatched_lines(lines, tuple(layouts), col),
    )


def load_fixed_feed(lines: DataFrame, layouts: Mapping[str, Layout], skip: int = 1, col: str = "value") -> FeedTables:
    """Load a fixed-width feed: lines tagged H, D and T (first character, case-sensitive) cut by width layouts.

    One trailing carriage return is dropped first. Each record type is a filter and one projection over the same
    lines; persist ``lines`` when writing all tables to avoid re-reading the source.
    """
    return _load_feed(lines, layouts, lambda d, lay: apply_width_layout(d, lay, skip=skip, col="__line"), col)


def load_delimited_feed(lines: DataFrame, layouts: Mapping[str, Layout], col: str = "value") -> FeedTables:
    """Load a delimited feed: lines tagged H, D and T, cut into tokens by delimited layouts."""
    return _load_feed(lines, layouts, lambda d, lay: apply_delimited_layout(d, lay, col="__line"), col)


def trailer_reconciliation(
    lines: DataFrame, trailer_count: Column, detail_tag: str = "D", trailer_tag: str = "T", col: str = "value"
) -> DataFrame:
    """Per file, the detail lines actually present against the count its trailer declares.

    Copies of a line (same file_name and line_no) count once. ``trailer_count`` is an expression over the
    cleaned line ``__line`` giving the declared count or NULL; when a file has several trailers the one with the
    largest line_no wins. ``matches`` compares the declared count with the detail count modulo 100, the width of
    the trailer's field, and is false when the declared count is NULL.
    """
    clean = lines.withColumn("__line", drop_trailing_cr(F.col(col)))
    is_trailer = F.substring("__line", 1, 1) == trailer_tag
    # Only the few derived fields cross the shuffle; copies of a line (same file and position) count once.
    slim = clean.select(
        "file_name",
        "line_no",
        (F.substring("__line", 1, 1) == detail_tag).alias("__detail"),
        is_trailer.alias("__trailer"),
        F.when(is_trailer, trailer_count).alias("__count"),
    ).dropDuplicates(["file_name", "line_no"])
    per_file = slim.groupBy("file_name").agg(
        F.count_if("__detail").alias("detail_lines"),
        F.max_by(F.col("__count"), F.when(F.col("__trailer"), F.col("line_no"))).alias("trailer_count"),
    )
    return per_file.select(
        "file_name",
        F.col("detail_lines").cast("long").alias("detail_lines"),
        F.col("trailer_count").cast("int").alias("trailer_count"),
        F.coalesce(F.col("trailer_count") == (F.col("detail_lines") % 100), F.lit(False)).alias("matches"),
    )
