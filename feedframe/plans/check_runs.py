"""Check-run jobs: stored parameterized checks, code rules, JSON metadata, partitioned landing and reports.

``check_runs`` rows carry the landing partition keys ``occ_id``, ``ccy_id`` and ``run_id`` (``occ_id`` 1 holds a
large share of the rows), raw codes and amounts, a tag array and a JSON metadata text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.operators.aggregates import count_gate
from feedframe.operators.columns import classify, extract_json_keys, stamp_message
from feedframe.operators.nested import replicate_rows
from feedframe.operators.sql import read_query_text, run_stored_query
from feedframe.session import read_table, work_dir
from feedframe.sources.files import AVRO, read_partitioned
from feedframe.sources.sinks import write_partitioned, write_partitioned_text

STORED_CHECK = os.path.join(os.path.dirname(__file__), "sql", "check_runs_by_test.sql")
PARTITION_KEYS = ["occ_id", "ccy_id", "run_id"]
RUN_SCHEMA = (
    "row_id bigint, test string, code string, amt string, tags array<string>, meta string, "
    "checked_at timestamp_ntz, occ_id bigint, ccy_id bigint, run_id bigint"
)
# Target environments each run is repeated for.
ENVIRONMENTS = ["prod", "uat"]
# The status report stamped on each landed run; slots are filled per partition.
STATUS_TEMPLATE = "1) total records: {total}\n2) total failed: {failed}\n3) overall status: {status}"


def count_gate_check(spark: SparkSession, tables_dir: str, test: str = "test1") -> DataFrame:
    """Run the stored check query with ``test`` bound as a parameter; one row with the count and PASS/FAIL."""
    text = read_query_text(spark, STORED_CHECK)
    rows = run_stored_query(spark, text, {"test": test}, {"check_runs": read_table(spark, tables_dir, "check_runs")})
    return count_gate(rows)


def classify_check_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each run by ordered rules on its raw code and amount; the first true rule wins."""
    runs = read_table(spark, tables_dir, "check_runs")
    code, amt = F.col("code"), F.col("amt")
    rules = [((code == "a") | (code == "d"), "A"), ((code == "b") & (amt == "4"), "B")]
    return classify(runs, "label", rules, "A1").select("row_id", "code", "amt", "label")


def extract_meta_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-level keys x and y of each run's JSON metadata, as text (NULL when missing or not JSON)."""
    runs = read_table(spark, tables_dir, "check_runs").select("row_id", "meta")
    return extract_json_keys(runs, "meta", ["x", "y"]).select("row_id", "x", "y")


def replicate_check_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run repeated once per target environment."""
    runs = read_table(spark, tables_dir, "check_runs").select("row_id", *PARTITION_KEYS, "test")
    return replicate_rows(runs, "env", ENVIRONMENTS)


def land_runs(runs: DataFrame, path: str) -> str:
    """Land runs as Avro under occ_id=/ccy_id=/run_id= folders, failing if the target exists."""
    return write_partitioned(runs, path, PARTITION_KEYS, fmt=AVRO, mode="errorifexists")


def read_partitioned_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land runs partitioned by three keys, then read back occ_id 2 / ccy_id 3 with folder pruning and typed keys."""
    path = land_runs(read_table(spark, tables_dir, "check_runs"), work_dir(spark, "runs-avro"))
    return read_partitioned(spark, path, AVRO, schema=RUN_SCHEMA, leading={"occ_id": 2, "ccy_id": 3})


def status_reports(landed: DataFrame) -> DataFrame:
    """One report per row: totals and failures of the row's (occ_id, ccy_id, run_id) partition."""
    per_partition = landed.groupBy(*PARTITION_KEYS).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("test").isNull()).alias("failed")
    )
    status = F.when(F.col("failed") == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))
    stamped = stamp_message(
        landed.select(*PARTITION_KEYS).join(per_partition, PARTITION_KEYS),
        "message",
        STATUS_TEMPLATE,
        {"total": F.col("total"), "failed": F.col("failed"), "status": status},
    )
    return stamped.select(*PARTITION_KEYS, "message")


def check_status_report(spark: SparkSession, tables_dir: str, occ_id: int = 1, outbound: str | None = None) -> DataFrame:
    """Land runs, read back one occ_id's folders, stamp each row with its partition's report, append as text.

    The reports of this run are returned; they are stored once, and the text files are written from there. With ``outbound``
    a rerun adds its files to those already in that folder; a fresh folder is used without it.
    """
    root = work_dir(spark, "check-status")
    landed_path = land_runs(read_table(spark, tables_dir, "check_runs"), f"{root}/landing")
    landed = read_partitioned(spark, landed_path, AVRO, schema=RUN_SCHEMA, leading={"occ_id": int(occ_id)})
    status_reports(landed).write.parquet(f"{root}/reports")
    reports = spark.read.parquet(f"{root}/reports")
    write_partitioned_text(reports, outbound or f"{root}/outbound", PARTITION_KEYS, col="message", mode="append")
    return reports


COUNT_GATE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rec_count, CASE WHEN count(*) = 0 THEN 'FAIL' ELSE 'PASS' END AS stat
FROM check_runs WHERE test = 'test1'
"""

CLASSIFY_CODES_SQL = """
SELECT row_id, code, amt,
  CASE WHEN code = 'a' OR code = 'd' THEN 'A' WHEN code = 'b' AND amt = '4' THEN 'B' ELSE 'A1' END AS label
FROM check_runs
"""

REPLICATE_RUNS_SQL = """
SELECT row_id, occ_id, ccy_id, run_id, test, env FROM check_runs CROSS JOIN (VALUES ('prod'), ('uat')) AS e(env)
"""

READ_PARTITIONED_RUNS_SQL = """
SELECT row_id, test, code, amt, tags, meta, checked_at, occ_id, ccy_id, run_id
FROM check_runs WHERE occ_id = 2 AND ccy_id = 3
"""

STATUS_REPORT_SQL = """
WITH p AS (SELECT occ_id, ccy_id, run_id, count(*) AS n, count(*) FILTER (WHERE test IS NULL) AS f
           FROM check_runs WHERE occ_id = 1 GROUP BY ALL)
SELECT c.occ_id, c.ccy_id, c.run_id,
  '1) total records: ' || p.n || chr(10) || '2) total failed: ' || p.f || chr(10) || '3) overall status: ' ||
  CASE WHEN p.f = 0 THEN 'PASS' ELSE 'FAIL' END AS message
FROM check_runs c JOIN p USING (occ_id, ccy_id, run_id)
"""
