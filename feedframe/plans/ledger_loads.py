"""Ledger load jobs: mixed-record files routed by a control-file description into staging tables.

The landed table ``control_feed_lines`` holds one row per physical line. Character 1 is the record type: ``9``
lines are control records (one per file is expected) and ``5`` lines are data records. The control description
below states the two tables, their load tests and their inclusive ``start:end`` fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedframe.functions.text import clean_field, digits_to_long
from feedframe.operators.aggregates import rows_digest
from feedframe.operators.layout import Layout
from feedframe.operators.feeds import slice_fixed
from feedframe.operators.routing import (
    Condition,
    ControlLoad,
    ControlTable,
    PositionField,
    control_record_counts,
    load_control_feed,
    record_lengths,
    route_records,
    split_control_detail,
)
from feedframe.session import read_table, work_dir
from feedframe.sources.files import read_csv_exact
from feedframe.sources.sinks import export_by_feed, export_tables_csv, write_tables

CONTROL_TABLE = "PRKEY_REC_CONTROL_T"
DATA_TABLE = "DATA_STG"

# The control file: control records first, then data records, each with its inclusive positions.
LEDGER_CONTROL = (
    ControlTable(
        CONTROL_TABLE,
        Condition(1, 1, ("9",)),
        (
            PositionField("IDENTIFIER", 1, 1),
            PositionField("FOLIO", 2, 4),
            PositionField("FILE_CREATED_DATE", 5, 12),
            PositionField("TOTAL_RECORDS", 13, 19),
            PositionField("TOTAL_DEBITS", 20, 36),
            PositionField("TOTAL_CREDITS", 37, 53),
            PositionField("PRKEY", 237, 244),
        ),
        date_field="FILE_CREATED_DATE",
        date_format="YYYYMMDD",
    ),
    ControlTable(
        DATA_TABLE,
        Condition(1, 1, ("5",)),
        (
            PositionField("IDENTIFIER", 1, 1),
            PositionField("ID", 2, 3),
            PositionField("UNIT", 4, 11),
            PositionField("NAME", 12, 14),
            PositionField("SALARY", 15, 19),
        ),
    ),
)

CONTROL_FIELDS = ["FOLIO", "FILE_CREATED_DATE", "TOTAL_RECORDS", "TOTAL_DEBITS", "TOTAL_CREDITS", "PRKEY"]
DATA_FIELDS = ["ID", "UNIT", "NAME", "SALARY"]

# Data records cut by (start, length) with padding kept; the amount is typed separately.
STAGED_POSITIONS = Layout.positions([("id", 1, 3), ("date", 4, 8), ("name", 12, 3), ("salary", 15, 5)])


def ledger_load(spark: SparkSession, tables_dir: str, staging: str | None = None) -> ControlLoad:
    """The ledger tables as lazy DataFrames; with ``staging`` the numbered lines are written there once first."""
    return load_control_feed(read_table(spark, tables_dir, "control_feed_lines"), LEDGER_CONTROL, staging=staging)


def load_ledger_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the ledger files: write the control table, the data table and the unmatched lines; return the data."""
    root = work_dir(spark, "ledger-load")
    load = ledger_load(spark, tables_dir, staging=f"{root}/numbered")
    paths = write_tables({**load.tables, "unmatched": load.unmatched}, root)
    return spark.read.parquet(paths[DATA_TABLE])


def ledger_unmatched_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger lines that no control-file table accepts, as the load sets them aside."""
    return ledger_load(spark, tables_dir).unmatched.select("file_name", "line_no", "value")


def ledger_control_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbered control records of every ledger file, with their declared date mask."""
    return ledger_load(spark, tables_dir).tables[CONTROL_TABLE]


def routed_ledger_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger line tagged with the first table that accepts it, or NULL."""
    lines = read_table(spark, tables_dir, "control_feed_lines")
    return route_records(lines, LEDGER_CONTROL).select("file_name", "line_no", "table_name")


def ledger_record_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table, the length of the first line it accepted in arrival order."""
    return record_lengths(route_records(read_table(spark, tables_dir, "control_feed_lines"), LEDGER_CONTROL))


def ledger_control_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger file, the number of control records and whether there is exactly one."""
    return control_record_counts(read_table(spark, tables_dir, "control_feed_lines"))


def ledger_totals_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each file's declared record count and debit total with its data records.

    Only files with exactly one control record are reconciled. Declared values are read when all digits;
    salaries count when they are 1 to 5 digits after cleaning, and are compared in cents.
    """
    lines = read_table(spark, tables_dir, "control_feed_lines")
    tag = F.substring("value", 1, 1)
    salary = digits_to_long(clean_field(F.substring("value", 15, 5)), 5)
    per_file = lines.groupBy("file_name").agg(
        F.count_if(tag == "9").alias("__controls"),
        F.max_by(F.col("value"), F.when(tag == "9", F.col("line_no"))).alias("__control"),
        F.count_if(tag == "5").alias("data_records"),
        F.coalesce(F.sum(F.when(tag == "5", salary)), F.lit(0)).alias("__salary"),
    )
    declared_records = digits_to_long(F.substring("__control", 13, 7), 7)
    declared_debits = digits_to_long(F.substring("__control", 20, 17), 17)
    return per_file.filter(F.col("__controls") == 1).select(
        "file_name",
        declared_records.alias("declared_records"),
        F.col("data_records").cast("long").alias("data_records"),
        declared_debits.alias("declared_debits"),
        (F.col("__salary") * 100).cast("long").alias("salary_cents"),
        F.coalesce(declared_records == F.col("data_records"), F.lit(False)).alias("records_match"),
        F.coalesce(declared_debits == F.col("__salary") * 100, F.lit(False)).alias("debits_match"),
    )


def _same_rows(name: str, back: DataFrame, table: DataFrame) -> int:
    """The number of rows of an export, which must hold the same rows as its table."""
    read, loaded = rows_digest(back.select(*table.columns)), rows_digest(table)
    if read != loaded:
        raise ValueError(f"the export of {name} does not read back as written: {read[0]} of {loaded[0]} rows")
    return read[0]


def export_ledger_tables_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export each loaded table as CSV with a header under ``<feed>/<table>/`` and count the rows read back."""
    root = work_dir(spark, "ledger-csv")
    load = ledger_load(spark, tables_dir, staging=f"{root}/numbered")
    paths = export_tables_csv(load.tables, root, feed="ledger_load")
    counts = []
    for name, path in paths.items():
        back = read_csv_exact(spark, path, load.tables[name].schema)
        counts.append((name, _same_rows(name, back, load.tables[name])))
    return spark.createDataFrame(counts, "table_name string, rows long")


def export_ledger_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export loaded tables as CSV under feed= and workflow= folders, control records apart; count rows read back."""
    root = work_dir(spark, "ledger-by-feed")
    load = ledger_load(spark, tables_dir, staging=f"{root}-numbered")
    paths = export_by_feed(load.tables, root, "ledger_load", "daily", control_table=CONTROL_TABLE)
    counts = []
    for name, path in paths.items():
        base = path.rsplit("/feed=", 1)[0]
        schema = StructType(
            list(load.tables[name].schema.fields) + [StructField("feed", StringType()), StructField("workflow", StringType())]
        )
        back = read_csv_exact(spark, path, schema, base_path=base)
        counts.append((name, "ledger_load", "daily", _same_rows(name, back, load.tables[name])))
    return spark.createDataFrame(counts, "table_name string, feed string, workflow string, rows long")


def ledger_data_with_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data records of the files that hold exactly one control record, each with that record's fields.

    The checks of all other files are written apart.
    """
    root = work_dir(spark, "ledger-checked")
    checks = control_record_counts(read_table(spark, tables_dir, "control_feed_lines"))
    checks.where("NOT has_one_control").write.parquet(f"{root}/rejected")
    control, detail = split_control_detail(ledger_load(spark, tables_dir, staging=f"{root}/numbered"), CONTROL_TABLE, DATA_TABLE)
    accepted = control.join(checks.where("has_one_control"), "file_name", "left_semi").select("file_name", *CONTROL_FIELDS)
    return detail.select("file_name", "line_no", *DATA_FIELDS).join(accepted, "file_name")


def staged_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines cut by (start, length) with padding kept; salary typed when it is all digits."""
    lines = read_table(spark, tables_dir, "control_feed_lines").filter(F.col("value").startswith("5"))
    cut = slice_fixed(lines, STAGED_POSITIONS)
    return cut.withColumn(
        "salary", F.when(F.col("salary").rlike(r"^[0-9]{1,5}\z"), F.col("salary").cast("int"))
    )


_CLEAN = "regexp_replace(regexp_replace({s}, '^\\x00+|\\x00+$', '', 'g'), '\\s+$', '')"


def _clean(start: int, end: int) -> str:
    return _CLEAN.format(s=f"substring(value, {start}, {end - start + 1})")


LEDGER_DATA_SQL = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_num, file_name, line_no,
  {_clean(1, 1)} AS IDENTIFIER, {_clean(2, 3)} AS ID, {_clean(4, 11)} AS UNIT,
  {_clean(12, 14)} AS NAME, {_clean(15, 19)} AS SALARY
FROM control_feed_lines
WHERE length(value) > 0 AND {_clean(1, 1)} = '5'
"""

LEDGER_CONTROL_RECORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_num, file_name, line_no,
  {_clean(1, 1)} AS IDENTIFIER, {_clean(2, 4)} AS FOLIO, {_clean(5, 12)} AS FILE_CREATED_DATE,
  'YYYYMMDD' AS DATE_FORMAT, {_clean(13, 19)} AS TOTAL_RECORDS, {_clean(20, 36)} AS TOTAL_DEBITS,
  {_clean(37, 53)} AS TOTAL_CREDITS, {_clean(237, 244)} AS PRKEY
FROM control_feed_lines
WHERE substring(value, 1, 1) = '9'
"""

LEDGER_DATA_WITH_CONTROL_SQL = f"""
WITH one AS (SELECT file_name FROM control_feed_lines GROUP BY file_name HAVING count(*) FILTER (WHERE substring(value, 1, 1) = '9') = 1)
SELECT d.file_name, d.line_no, {', '.join(f'd.{c}' for c in DATA_FIELDS)}, {', '.join(f'c.{c}' for c in CONTROL_FIELDS)}
FROM ({LEDGER_DATA_SQL}) d JOIN ({LEDGER_CONTROL_RECORDS_SQL}) c USING (file_name) JOIN one USING (file_name)
"""

ROUTED_LINES_SQL = f"""
SELECT file_name, line_no,
  CASE WHEN length(value) > 0 AND {_clean(1, 1)} = '9' THEN 'PRKEY_REC_CONTROL_T'
       WHEN length(value) > 0 AND {_clean(1, 1)} = '5' THEN 'DATA_STG' END AS table_name
FROM control_feed_lines
"""

RECORD_LENGTHS_SQL = f"""
WITH r AS ({ROUTED_LINES_SQL.replace('SELECT file_name, line_no,', 'SELECT file_name, line_no, value,', 1)})
SELECT table_name, CAST(arg_min(length(value), (file_name, line_no)) AS INTEGER) AS record_length
FROM r WHERE table_name IS NOT NULL GROUP BY table_name
"""

CONTROL_CHECK_SQL = """
SELECT file_name, CAST(count(*) FILTER (WHERE substring(value, 1, 1) = '9') AS BIGINT) AS control_records,
       count(*) FILTER (WHERE substring(value, 1, 1) = '9') = 1 AS has_one_control
FROM control_feed_lines GROUP BY file_name
"""

TOTALS_RECONCILIATION_SQL = f"""
WITH f AS (
  SELECT file_name,
    count(*) FILTER (WHERE substring(value, 1, 1) = '9') AS controls,
    max(value) FILTER (WHERE substring(value, 1, 1) = '9') AS control,
    count(*) FILTER (WHERE substring(value, 1, 1) = '5') AS data_records,
    coalesce(sum(CASE WHEN substring(value, 1, 1) = '5' AND regexp_matches({_clean(15, 19)}, '^[0-9]{{1,5}}$')
                      THEN CAST({_clean(15, 19)} AS BIGINT) END), 0) AS salary
  FROM control_feed_lines GROUP BY file_name),
d AS (
  SELECT file_name, data_records, salary * 100 AS salary_cents,
    CASE WHEN regexp_matches(substring(control, 13, 7), '^[0-9]{{1,7}}$') THEN CAST(substring(control, 13, 7) AS BIGINT) END AS declared_records,
    CASE WHEN regexp_matches(substring(control, 20, 17), '^[0-9]{{1,17}}$') THEN CAST(substring(control, 20, 17) AS BIGINT) END AS declared_debits
  FROM f WHERE controls = 1)
SELECT file_name, declared_records, CAST(data_records AS BIGINT) AS data_records, declared_debits,
       CAST(salary_cents AS BIGINT) AS salary_cents,
       coalesce(declared_records = data_records, false) AS records_match,
       coalesce(declared_debits = salary_cents, false) AS debits_match
FROM d
"""

STAGED_POSITIONS_SQL = """
SELECT file_name, line_no, substring(value, 1, 3) AS id, substring(value, 4, 8) AS date,
  substring(value, 12, 3) AS name,
  CASE WHEN regexp_matches(substring(value, 15, 5), '^[0-9]{1,5}$') THEN CAST(substring(value, 15, 5) AS INTEGER) END AS salary
FROM control_feed_lines WHERE starts_with(value, '5')
"""

LEDGER_UNMATCHED_SQL = f"""
SELECT file_name, line_no, value FROM control_feed_lines
WHERE NOT (length(value) > 0 AND {_clean(1, 1)} IN ('9', '5'))
"""

_TABLE_ROWS = f"""
SELECT 'PRKEY_REC_CONTROL_T' AS table_name,
       CAST(count(*) FILTER (WHERE length(value) > 0 AND {_clean(1, 1)} = '9') AS BIGINT) AS rows
FROM control_feed_lines
UNION ALL
SELECT 'DATA_STG', CAST(count(*) FILTER (WHERE length(value) > 0 AND {_clean(1, 1)} = '5') AS BIGINT)
FROM control_feed_lines
"""

EXPORT_TABLES_CSV_SQL = _TABLE_ROWS

EXPORT_BY_FEED_SQL = f"""
SELECT table_name, 'ledger_load' AS feed, 'daily' AS workflow, rows FROM ({_TABLE_ROWS})
"""
