"""Keys so frequent that the task which handles them would be overloaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.functions.text import utf8_text
from feedframe.session import read_table

# Columns by which the landed tables are grouped and joined.
KEY_COLUMNS = [
    ("ledger_steps", "ledger_id"), ("messages", "key"), ("check_runs", "occ_id"), ("price_quotes", "item"), ("events", "user_id"),
    ("lineitem", "l_suppkey"),
]


def frequent_keys(df: DataFrame, column: str, percent: int = 1) -> DataFrame:
    """Values of ``column`` that at least ``percent`` of all rows hold: key, key_rows, table_rows and parts.

    ``parts`` is the smallest number of parts whose average is at most that share. NULL is a value like others. Rows are
    counted where they are read, so only one row per value and task is shuffled; at most ``100 / percent`` rows come out.
    """
    counts = df.groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("key_rows"))
    total = df.agg(F.count(F.lit(1)).alias("table_rows"))  # one row
    share = F.col("table_rows") * percent
    found = counts.crossJoin(F.broadcast(total)).where(F.col("key_rows") * 100 >= share)
    return found.withColumn("parts", F.expr(f"CAST((key_rows * 100 + table_rows * {percent} - 1) DIV (table_rows * {percent}) AS INT)"))


def overloading_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frequent keys of every table that is grouped or joined by one, and into how many parts to split each."""

    def of_table(table: str, column: str) -> DataFrame:
        found = frequent_keys(read_table(spark, tables_dir, table), column)
        text = utf8_text(F.col("key")) if dict(found.dtypes)["key"] == "binary" else F.col("key").cast("string")
        return found.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), text.alias("key_value"), "key_rows", "table_rows", "parts")

    return reduce(DataFrame.union, (of_table(*x) for x in KEY_COLUMNS))


OVERLOADING_KEYS_SQL = """
WITH k AS (
  SELECT 'ledger_steps' AS table_name, 'ledger_id' AS column_name, CAST(ledger_id AS VARCHAR) AS key_value FROM ledger_steps
  UNION ALL SELECT 'messages', 'key', decode(key) FROM messages
  UNION ALL SELECT 'check_runs', 'occ_id', CAST(occ_id AS VARCHAR) FROM check_runs
  UNION ALL SELECT 'price_quotes', 'item', item FROM price_quotes
  UNION ALL SELECT 'events', 'user_id', CAST(user_id AS VARCHAR) FROM events
  UNION ALL SELECT 'lineitem', 'l_suppkey', CAST(l_suppkey AS VARCHAR) FROM lineitem),
c AS (SELECT *, count(*) AS key_rows FROM k GROUP BY ALL), t AS (SELECT table_name, count(*) AS table_rows FROM k GROUP BY table_name)
SELECT c.table_name, column_name, key_value, key_rows, table_rows, CAST((key_rows * 100 + table_rows - 1) // table_rows AS INTEGER) AS parts
FROM c JOIN t USING (table_name) WHERE key_rows * 100 >= table_rows
"""
