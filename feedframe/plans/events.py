"""Jobs over user events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.operators.neighbours import with_neighbours
from feedframe.operators.ordered import default_buckets, sample_split_points
from feedframe.session import read_table


def repeated_error_alerts(spark: SparkSession, tables_dir: str, errors: int = 3, within: str = "24 hours") -> DataFrame:
    """An alert for every error of a user that is at least the third within 24 hours, and since when they came.

    Copies of an event count once. Each error looks at the one two places before it; a user with very many errors is
    spread over all tasks.
    """
    event = ["event_id", "user_id", "ts"]
    found = read_table(spark, tables_dir, "events").where("event_type = 'error' AND user_id IS NOT NULL AND ts IS NOT NULL").select(*event)
    points = sample_split_points(found, [F.col(c) for c in ("user_id", "ts", "event_id")], default_buckets(found))
    near = with_neighbours(found.distinct(), ["user_id"], ["ts", "event_id"], {"since": ("ts", 1 - errors)}, split_points=points)
    return near.where(F.col("ts") - F.col("since") <= F.expr(f"INTERVAL {within}"))


REPEATED_ERRORS_SQL = """
SELECT * FROM (
  SELECT event_id, user_id, ts, lag(ts, 2) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS since
  FROM (SELECT DISTINCT event_id, user_id, ts FROM events WHERE event_type = 'error' AND user_id IS NOT NULL AND ts IS NOT NULL))
WHERE ts - since <= INTERVAL 24 HOURS
"""
