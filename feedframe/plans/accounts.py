"""Account maintenance: upsert a change set, delete by rate, append new accounts, sector flags, review dates.

The maintained table is written below the session's shared checkpoint folder and read back, which also cuts the
lineage before the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.operators.columns import drop_zero_columns, shift_months
from feedframe.operators.neighbours import with_last_values, with_neighbours
from feedframe.operators.ordered import default_buckets, running_aggregate, sample_split_points
from feedframe.operators.tables import cross_join, delete_where, insert_rows, lookup_join, new_keys_only, upsert
from feedframe.session import read_table, work_dir

UPDATED_COLUMNS = ["status", "credit_limit"]
SECTOR_FLAGS = ["automotive_sports", "cleantech", "entertainment", "health", "manufacturing", "finance"]


def merged_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    accounts = read_table(spark, tables_dir, "accounts")
    changes = read_table(spark, tables_dir, "account_changes")
    return upsert(accounts, changes, ["acct_id"], UPDATED_COLUMNS)


def _write_and_read(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = work_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def upsert_account_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the change set into the accounts (update matched, insert new) and write the merged table."""
    return _write_and_read(spark, merged_accounts(spark, tables_dir), "accounts-upserted")


def delete_accounts_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts without rate 10.1, by keeping rows where ``rate != 10.1`` is true (NULL rates go too)."""
    return delete_where(read_table(spark, tables_dir, "accounts"), F.col("rate") == 10.1)


def insert_account_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All accounts, then one row per change of an account not yet in the table (by position)."""
    accounts = read_table(spark, tables_dir, "accounts")
    changes = read_table(spark, tables_dir, "account_changes")
    new = new_keys_only(changes, accounts, ["acct_id"]).select(
        "acct_id",
        F.lit(None).cast("string").alias("company_name"),
        F.lit(None).cast("string").alias("sector"),
        "status",
        "credit_limit",
        F.lit(None).cast("double").alias("rate"),
        F.lit(None).cast("string").alias("review_date"),
        F.lit(None).cast("long").alias("review_months"),
    )
    return insert_rows(accounts, new)


def account_upsert_then_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The maintenance script end to end: upsert, write, delete rate 10.1 (and NULL rates), write again."""
    merged = _write_and_read(spark, merged_accounts(spark, tables_dir), "accounts-upserted")
    return _write_and_read(spark, delete_where(merged, F.col("rate") == 10.1), "accounts-maintained")


def account_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every account with the period in which it was valid; changes without an account are set aside.

    A NULL in a change keeps the value before it. No account is a group in one task, and no table is joined to itself.
    """
    root = work_dir(spark, "account-history")
    changes = read_table(spark, tables_dir, "account_changes")
    changes.where("acct_id IS NULL").write.parquet(f"{root}/set-aside")
    first = read_table(spark, tables_dir, "accounts").selectExpr(
        "acct_id", "CAST(NULL AS timestamp_ntz) AS valid_from", "CAST(NULL AS bigint) AS change_id", "status", "credit_limit", "0 AS is_change"
    )
    later = changes.where("acct_id IS NOT NULL").selectExpr("acct_id", "changed_at", "change_id", "status", "credit_limit", "1")
    versions, by, order = first.union(later), ["acct_id"], ["valid_from", "change_id"]
    points = sample_split_points(versions, [F.col(c) for c in by + order], default_buckets(versions))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    numbered = stored(running_aggregate(versions, by, order, {"version": "is_change"}, split_points=points), "numbered")
    valued = stored(with_last_values(numbered, by, order, {f"{c}_now": c for c in UPDATED_COLUMNS}, split_points=points), "valued")
    history = with_neighbours(valued, by, order, {"valid_to": ("valid_from", 1), "next": ("version", 1)}, split_points=points)
    values = (F.col(f"{c}_now").alias(c) for c in UPDATED_COLUMNS)
    return stored(history.select("acct_id", "version", *values, "valid_from", "valid_to", F.isnull("next").alias("is_current")), "history")


def company_sector_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts joined to their sector's flags; flag columns that are 0 on every joined row are dropped."""
    accounts = read_table(spark, tables_dir, "accounts").select("acct_id", "company_name", "sector")
    sectors = read_table(spark, tables_dir, "sectors")
    joined = lookup_join(accounts, sectors, "sector", "sector_name")
    return drop_zero_columns(joined, SECTOR_FLAGS)


def shift_review_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's ISO review date moved by its own number of months, clamped to the month's end."""
    accounts = read_table(spark, tables_dir, "accounts")
    return shift_months(accounts, "review_date", "review_months", "shifted_date").select(
        "acct_id", "review_date", "review_months", "shifted_date"
    )


def sector_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ordered pair of sector rows, self-pairs included, clashing names suffixed _1 and _2.

    The result has the square of the lookup's rows.
    """
    sectors = read_table(spark, tables_dir, "sectors").select("sector_name", "finance")
    return cross_join(sectors, sectors).select("sector_name_1", "finance_1", "sector_name_2", "finance_2")


UPSERT_SQL = """
SELECT coalesce(a.acct_id, c.acct_id) AS acct_id, a.company_name, a.sector, a.rate, a.review_date, a.review_months,
  coalesce(c.status, a.status) AS status, coalesce(c.credit_limit, a.credit_limit) AS credit_limit
FROM accounts a FULL OUTER JOIN account_changes c ON a.acct_id = c.acct_id
"""

CHANGE_HISTORY_SQL = """
WITH e AS (SELECT acct_id, NULL::TIMESTAMP AS valid_from, NULL::BIGINT AS id, status, credit_limit, 0 AS n FROM accounts
           UNION ALL SELECT acct_id, changed_at, change_id, status, credit_limit, 1 FROM account_changes WHERE acct_id IS NOT NULL)
SELECT acct_id, CAST(sum(n) OVER upto AS BIGINT) AS version, last_value(status IGNORE NULLS) OVER upto AS status,
  last_value(credit_limit IGNORE NULLS) OVER upto AS credit_limit, valid_from, lead(valid_from) OVER line AS valid_to, lead(n) OVER line IS NULL AS is_current
FROM e WINDOW line AS (PARTITION BY acct_id ORDER BY n, valid_from, id),
  upto AS (PARTITION BY acct_id ORDER BY n, valid_from, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

DELETE_WHERE_SQL = "SELECT * FROM accounts WHERE rate != 10.1"

INSERT_ROWS_SQL = """
SELECT * FROM accounts
UNION ALL
SELECT c.acct_id, NULL, NULL, c.status, c.credit_limit, NULL, NULL, NULL
FROM account_changes c WHERE c.acct_id IS NOT NULL AND c.acct_id NOT IN (SELECT acct_id FROM accounts)
"""

UPSERT_THEN_DELETE_SQL = f"SELECT * FROM ({UPSERT_SQL}) WHERE rate != 10.1"

SHIFT_REVIEW_DATES_SQL = """
SELECT acct_id, review_date, review_months,
  CAST(CASE WHEN regexp_matches(review_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN try_strptime(review_date, '%Y-%m-%d')::DATE + to_months(CAST(review_months AS INTEGER)) END AS DATE) AS shifted_date
FROM accounts
"""

SECTOR_PAIRS_SQL = """
SELECT l.sector_name AS sector_name_1, l.finance AS finance_1, r.sector_name AS sector_name_2, r.finance AS finance_2
FROM sectors l CROSS JOIN sectors r
"""

# On the landed sectors, health is 0 on every row and so is dropped; the other five flags remain.
SECTOR_FLAGS_SQL = """
SELECT a.acct_id, a.company_name, a.sector, s.automotive_sports, s.cleantech, s.entertainment, s.manufacturing, s.finance
FROM accounts a JOIN sectors s ON a.sector = s.sector_name
"""
