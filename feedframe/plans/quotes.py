"""Price quote jobs: global ranks, per-item maxima through chained SQL views, frequencies, labels, exports.

Items are heavily skewed. The global rank never sends the table to one task: it is a running count over the
distinct (item, sell_price) values, split into range buckets, joined back to the quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.operators.columns import label_profit, prefix_values
from feedframe.operators.sql import run_sql
from feedframe.operators.tables import keep_where
from feedframe.operators.windows import global_rank, with_group_count
from feedframe.session import read_table, work_dir
from feedframe.sources.files import read_quoted_csv
from feedframe.sources.sinks import write_quoted_csv

# Per-item maxima over the ranked quotes, run as SQL over the ranked view.
MAX_WITH_RANK_QUERY = """
SELECT item, max(sell_price) AS max_sell_price, max(rank_no) AS max_rank
FROM {ranked}
GROUP BY item
"""


def ranked_quotes(quotes: DataFrame) -> DataFrame:
    return global_rank(quotes, ["item", "sell_price"], "rank_no").withColumn("rank_no", F.col("rank_no").cast("int"))


def quote_global_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote ranked over the whole table by item, then selling price (NULLs first, ties share)."""
    quotes = read_table(spark, tables_dir, "price_quotes").select("quote_id", "item", "sell_price")
    return ranked_quotes(quotes)


def quote_max_with_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, the highest selling price and the highest global rank, by SQL over the ranked view."""
    quotes = read_table(spark, tables_dir, "price_quotes").select("quote_id", "item", "sell_price")
    return run_sql(spark, MAX_WITH_RANK_QUERY, {"ranked": ranked_quotes(quotes)})


def item_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each quote with the number of quotes of its item (0 for a NULL item)."""
    quotes = read_table(spark, tables_dir, "price_quotes").select("quote_id", "item")
    return with_group_count(quotes, "item", "item_count").select("quote_id", "item", "item_count")


def label_quote_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``profit`` when a quote sells above cost, otherwise ``loss``."""
    quotes = read_table(spark, tables_dir, "price_quotes")
    return label_profit(quotes).select("quote_id", "cost_price", "sell_price", "profit_status")


def prefix_all_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value of every column prefixed with ``prefix_val_``, all as text; NULL stays NULL."""
    return prefix_values(read_table(spark, tables_dir, "price_quotes"), "prefix_val_")


def equal_price_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes whose selling price equals their cost price."""
    return keep_where(read_table(spark, tables_dir, "price_quotes"), F.col("cost_price") == F.col("sell_price"))


def quotes_through_quoted_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quotes as CSV with every value quoted, and read them back with the source types."""
    quotes = read_table(spark, tables_dir, "price_quotes")
    path = write_quoted_csv(quotes, work_dir(spark, "quoted-csv"))
    return read_quoted_csv(spark, path, quotes.schema)


QUOTE_GLOBAL_RANK_SQL = """
SELECT quote_id, item, sell_price,
  CAST(rank() OVER (ORDER BY item ASC NULLS FIRST, sell_price ASC NULLS FIRST) AS INTEGER) AS rank_no
FROM price_quotes
"""

QUOTE_MAX_WITH_RANK_SQL = f"""
WITH ranked AS ({QUOTE_GLOBAL_RANK_SQL})
SELECT item, max(sell_price) AS max_sell_price, max(rank_no) AS max_rank FROM ranked GROUP BY item
"""

ITEM_FREQUENCY_SQL = """
SELECT quote_id, item, CAST(count(item) OVER (PARTITION BY item) AS BIGINT) AS item_count FROM price_quotes
"""

LABEL_PROFIT_SQL = """
SELECT quote_id, cost_price, sell_price,
  CASE WHEN sell_price > cost_price THEN 'profit' ELSE 'loss' END AS profit_status
FROM price_quotes
"""

PREFIX_ALL_VALUES_SQL = """
SELECT 'prefix_val_' || CAST(quote_id AS VARCHAR) AS quote_id, 'prefix_val_' || item AS item,
  'prefix_val_' || CAST(cost_price AS VARCHAR) AS cost_price, 'prefix_val_' || CAST(sell_price AS VARCHAR) AS sell_price,
  'prefix_val_' || strftime(quoted_on, '%Y-%m-%d') AS quoted_on
FROM price_quotes
"""

EQUAL_PRICE_QUOTES_SQL = "SELECT * FROM price_quotes WHERE cost_price = sell_price"

QUOTED_CSV_ROUND_TRIP_SQL = "SELECT * FROM price_quotes"
