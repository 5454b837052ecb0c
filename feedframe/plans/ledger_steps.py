"""Ledger step analytics: running totals, per-ledger balances, key/value export, step codes and counts.

``ledger_steps`` has one row per posted step. Running totals over the whole table and per ledger (one ledger is
shared and hot) use range-bucketed running sums, so no single task holds the table or the hot ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.operators.aggregates import count_rows
from feedframe.operators.columns import split_column
from feedframe.operators.nested import columns_to_rows
from feedframe.operators.ordered import running_aggregate
from feedframe.operators.quantiles import exact_quantiles
from feedframe.operators.rules import with_first_rule
from feedframe.operators.windows import running_imbalance, running_totals
from feedframe.session import read_table

TOTAL_COLUMNS = {"adj_count": "count", "adj_debit": "debit", "adj_credit": "credit"}


def _with_running_totals(steps: DataFrame) -> DataFrame:
    run = running_totals(steps, TOTAL_COLUMNS, order=["step_name"])
    return running_imbalance(run, "adj_debit", "adj_credit", "adj_amount")


def ledger_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count, debit and credit over all steps ordered by step name (ties share), and the credit-debit gap."""
    steps = read_table(spark, tables_dir, "ledger_steps")
    return _with_running_totals(steps).select(
        "entry_id", "step_name", "count", "debit", "credit",
        F.col("adj_count").cast("long").alias("adj_count"), "adj_debit", "adj_credit", "adj_amount",
    )


def ledger_running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger, running debit, credit and balance in posting order (posted_at, then entry_id)."""
    steps = read_table(spark, tables_dir, "ledger_steps")
    run = running_aggregate(
        steps, ["ledger_id"], [F.col("posted_at"), F.col("entry_id")],
        {"run_debit": F.col("debit"), "run_credit": F.col("credit")}, count_as="step_seq",
    )
    balance = F.when(
        F.col("run_debit").isNull() & F.col("run_credit").isNull(), F.lit(None).cast("double")
    ).otherwise(F.coalesce(F.col("run_credit"), F.lit(0.0)) - F.coalesce(F.col("run_debit"), F.lit(0.0)))
    return run.select("entry_id", "ledger_id", "posted_at", "step_seq", "run_debit", "run_credit", balance.alias("balance"))


def ledger_totals_as_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of the steps with their running totals as an (entry_id, key, value) text row."""
    steps = read_table(spark, tables_dir, "ledger_steps")
    full = _with_running_totals(steps).select(
        "entry_id", "ledger_id", "step_col", "step_name", "status", "count", "debit", "credit", "posted_at",
        F.col("adj_count").cast("long").alias("adj_count"), "adj_debit", "adj_credit", "adj_amount",
    )
    return columns_to_rows(full, ids=["entry_id"])


def split_step_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coded step split at '-' into its code and number; the source column is kept."""
    steps = read_table(spark, tables_dir, "ledger_steps")
    return split_column(steps, "step_col", "-", ["step_code", "step_no"]).select(
        "entry_id", "step_col", "step_code", "step_no"
    )


def count_zero_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All steps and those with a zero step count, in one pass."""
    return count_rows(read_table(spark, tables_dir, "ledger_steps"), F.col("count") == 0, "total_rows", "zero_rows")


LEDGER_RUNNING_TOTALS_SQL = """
SELECT entry_id, step_name, "count", debit, credit,
  CAST(sum("count") OVER w AS BIGINT) AS adj_count, sum(debit) OVER w AS adj_debit, sum(credit) OVER w AS adj_credit,
  abs(sum(credit) OVER w - sum(debit) OVER w) AS adj_amount
FROM ledger_steps
WINDOW w AS (ORDER BY step_name RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LEDGER_RUNNING_BALANCE_SQL = """
SELECT entry_id, ledger_id, posted_at, CAST(row_number() OVER w AS BIGINT) AS step_seq,
  sum(debit) OVER w AS run_debit, sum(credit) OVER w AS run_credit,
  CASE WHEN sum(debit) OVER w IS NULL AND sum(credit) OVER w IS NULL THEN NULL
       ELSE coalesce(sum(credit) OVER w, 0) - coalesce(sum(debit) OVER w, 0) END AS balance
FROM ledger_steps
WINDOW w AS (PARTITION BY ledger_id ORDER BY posted_at, entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SPLIT_STEP_CODES_SQL = """
SELECT entry_id, step_col, string_split(step_col, '-')[1] AS step_code, string_split(step_col, '-')[2] AS step_no
FROM ledger_steps
"""

COUNT_ZERO_STEPS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE "count" = 0) AS BIGINT) AS zero_rows
FROM ledger_steps
"""

_PAIR_TEXT = {
    "ledger_id": "CAST(ledger_id AS VARCHAR)",
    "step_col": "step_col",
    "step_name": "step_name",
    "status": "status",
    "count": 'CAST("count" AS VARCHAR)',
    "debit": "printf('%.2f', debit)",
    "credit": "printf('%.2f', credit)",
    "posted_at": "strftime(posted_at, '%Y-%m-%d %H:%M:%S.%f')",
    "adj_count": "CAST(adj_count AS VARCHAR)",
    "adj_debit": "printf('%.2f', adj_debit)",
    "adj_credit": "printf('%.2f', adj_credit)",
    "adj_amount": "printf('%.2f', adj_amount)",
}

# Doubles exactly at a rounding midpoint may round either way, so compare this one with a tolerance of one cent.
LEDGER_TOTALS_AS_PAIRS_SQL = "WITH t AS (SELECT s.*, r.adj_count, r.adj_debit, r.adj_credit, r.adj_amount FROM ledger_steps s JOIN ({}) r USING (entry_id))\n".format(
    LEDGER_RUNNING_TOTALS_SQL
) + "\nUNION ALL\n".join(
    f"SELECT entry_id, '{key}' AS key, CASE WHEN {'\"count\"' if key == 'count' else key} IS NULL THEN NULL ELSE {expr} END AS value FROM t"
    for key, expr in _PAIR_TEXT.items()
)


def posted_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account code of every ledger step, from the first posting rule that fits its name, debit and day."""
    steps, rules = read_table(spark, tables_dir, "ledger_steps"), read_table(spark, tables_dir, "posting_rules")
    ranges = [("debit", "min_debit", "max_debit"), (F.col("posted_at").cast("date"), "valid_from", "valid_to")]
    found = with_first_rule(
        steps.select("entry_id", "step_name", "debit", "posted_at"), rules, ("step_name", "step_name"), ranges,
        order=["priority", "rule_id"], take=["rule_id", "account_code"],
    )
    return found.select("entry_id", "rule_id", "account_code")


POSTED_ACCOUNTS_SQL = """
WITH fit AS (
  SELECT s.entry_id, r.rule_id, r.account_code FROM ledger_steps s JOIN posting_rules r
    ON coalesce(r.step_name = s.step_name, true) AND (r.min_debit IS NULL OR s.debit >= r.min_debit) AND (r.max_debit IS NULL OR s.debit < r.max_debit)
    AND coalesce(CAST(s.posted_at AS DATE) >= r.valid_from, true) AND coalesce(CAST(s.posted_at AS DATE) < r.valid_to, true)
  QUALIFY row_number() OVER (PARTITION BY s.entry_id ORDER BY r.priority, r.rule_id) = 1)
SELECT entry_id, rule_id, account_code FROM ledger_steps LEFT JOIN fit USING (entry_id)
"""


def unusual_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries whose debit lies over one and a half quartile ranges outside the quartiles of their step, for an audit.

    A debit within a millionth of the limit is not unusual.
    """
    steps = read_table(spark, tables_dir, "ledger_steps").select("entry_id", "step_name", "debit")
    quartiles = exact_quantiles(steps, ["step_name"], "debit", {"q1": (1, 4), "q3": (3, 4)})
    far = "debit < q1 - 1.5 * (q3 - q1) - 0.000001 OR debit > q3 + 1.5 * (q3 - q1) + 0.000001"
    return steps.join(quartiles, "step_name").where(far).select("entry_id", "step_name", "debit", "q1", "q3")


UNUSUAL_ENTRIES_SQL = """
WITH q AS (SELECT step_name, quantile_disc(debit, 0.25) AS q1, quantile_disc(debit, 0.75) AS q3 FROM ledger_steps GROUP BY step_name)
SELECT entry_id, step_name, debit, q1, q3 FROM ledger_steps JOIN q USING (step_name)
WHERE debit < q1 - 1.5 * (q3 - q1) - 0.000001 OR debit > q3 + 1.5 * (q3 - q1) + 0.000001
"""
