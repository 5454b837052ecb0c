"""Feed loads straight from landed files: read the lines with their positions, then load them by layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from feedframe.operators.feeds import FeedTables, load_delimited_feed, load_fixed_feed
from feedframe.operators.layout import Layout
from feedframe.operators.routing import ControlLoad, ControlTable, load_control_feed
from feedframe.sources.lines import read_lines


def load_fixed_feed_files(
    spark: SparkSession, path: str, layouts: Mapping[str, Layout], encoding: str | None = None
) -> FeedTables:
    """Header, detail, trailer and unmatched lines of the fixed-width feed files under ``path``."""
    return load_fixed_feed(read_lines(spark, path, encoding=encoding), layouts)


def load_delimited_feed_files(
    spark: SparkSession, path: str, layouts: Mapping[str, Layout], encoding: str | None = None
) -> FeedTables:
    """Header, detail, trailer and unmatched lines of the delimited feed files under ``path``."""
    return load_delimited_feed(read_lines(spark, path, encoding=encoding), layouts)


def load_control_files(
    spark: SparkSession, path: str, tables: Sequence[ControlTable], encoding: str | None = None
) -> ControlLoad:
    """The tables a control description loads from the mixed-record files under ``path``."""
    return load_control_feed(read_lines(spark, path, encoding=encoding), tables)
