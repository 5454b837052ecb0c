"""Print-run feed jobs: load landed fixed-width and pipe-delimited feed files into typed tables and check them.

Each job takes ``(spark, tables_dir)`` and reads the landed lines table ``fixed_feed_lines`` or
``pipe_feed_lines`` (one row per physical line: ``file_name``, ``line_no``, ``value``). Jobs that load write their
tables below the session's shared checkpoint folder and return the detail table read back from what was written.

The ``*_SQL`` constants state the same results in plain SQL over the landed tables; the tests compare each job
with its SQL in DuckDB.
"""

from __future__ import annotations

import json
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.functions.text import digits_to_int, drop_trailing_cr, scrub_non_printable, skip_prefix, strict_date
from feedframe.operators.columns import rename
from feedframe.operators.feeds import (
    FeedTables,
    apply_delimited_layout,
    apply_width_layout,
    load_delimited_feed,
    load_fixed_feed,
    slice_by_layout,
    trailer_reconciliation,
    unmatched_lines,
)
from feedframe.operators.layout import Layout, layouts_from_json
from feedframe.operators.ordered import default_buckets, running_aggregate, sample_split_points
from feedframe.session import read_table, work_dir
from feedframe.sources.files import AVRO, read_avro
from feedframe.sources.sinks import write_tables

# Detail fields of the print-run feed, in order, with their widths in the fixed-width form.
DETAIL_FIELDS = [
    ("run_id", 8),
    ("adf_job_id", 13),
    ("rov_dttime", 14),
    ("prnt_strem", 24),
    ("orgnl_stmt_ent", 2),
    ("prnt_job_id", 7),
    ("prnt_site", 6),
    ("actual_statement_count", 5),
    ("rprnt_ind", 1),
    ("ongnl_prnt_job_id", 0),
    ("dspch_dttime", 14),
    ("job_doc_id", 3),
    ("usid", 20),
    ("phys_pg_cnt", 2),
    ("logic_pg_cnt", 2),
]
HEADER_FIELDS = [("file_title", 22), ("file_date", 8)]
TRAILER_FIELDS = [("total_logical_records", 2), ("rec_cnt_head_trail", 1)]

FIXED_LAYOUTS = {
    "H": Layout.widths(HEADER_FIELDS),
    "D": Layout.widths(DETAIL_FIELDS),
    "T": Layout.widths(TRAILER_FIELDS),
}

# The pipe form: token 0 is the record tag, the fields follow in the same order.
PIPE_LAYOUTS = {
    tag: Layout.tokens([("record_tag", "|")] + [(name, "|") for name, _ in fields])
    for tag, fields in (("H", HEADER_FIELDS), ("D", DETAIL_FIELDS), ("T", TRAILER_FIELDS))
}

# Detail layout with declared types; text that does not convert becomes NULL.
TYPED_DETAIL_LAYOUT = Layout.widths(
    [
        (name, width, {"actual_statement_count": "int", "phys_pg_cnt": "int", "logic_pg_cnt": "int",
                       "rov_dttime": "timestamp:yyyyMMddHHmmss", "dspch_dttime": "timestamp:yyyyMMddHHmmss"}.get(name, "string"))
        for name, width in DETAIL_FIELDS
    ]
)

# The detail fields by position: each starts where the one before it ends, after the record tag.
DETAIL_POSITIONS = json.dumps(
    {"schema": [{"Column": name, "From": 2 + sum(w for _, w in DETAIL_FIELDS[:i]), "To": width} for i, (name, width) in enumerate(DETAIL_FIELDS)]}
)

# Columns of the published statements, in the order of the detail fields.
TARGET_FIELDS = [
    "run_id", "adf_job_id", "rev_dttime", "prat__strem", "orgnl_stmt_ent", "prnt_job_id", "Ront_site", "actual_statement_count",
    "perat_ind", "orant_prat_job_id", "dspch_dttime", "job_doc_id", "usid", "phys_pg_ent", "Logic_pg_cnt",
]

DETAIL_COLUMNS = ["file_name", "line_no"] + [name for name, _ in DETAIL_FIELDS]


def _drop_tags(tables: FeedTables) -> FeedTables:
    return FeedTables(
        header=tables.header.drop("record_tag"),
        detail=tables.detail.drop("record_tag"),
        trailer=tables.trailer.drop("record_tag"),
        unmatched=tables.unmatched,
    )


def fixed_feed_tables(lines: DataFrame) -> FeedTables:
    """Header, detail, trailer and quarantined lines of a fixed-width print-run feed."""
    return load_fixed_feed(lines, FIXED_LAYOUTS)


def pipe_feed_tables(lines: DataFrame) -> FeedTables:
    """Header, detail, trailer and quarantined lines of a pipe-delimited print-run feed."""
    return _drop_tags(load_delimited_feed(lines, PIPE_LAYOUTS))


def _load_and_write(spark: SparkSession, lines: DataFrame, cut, tables_of, job: str) -> dict[str, DataFrame]:
    """Write the header, detail, trailer and unmatched tables of a feed and read them back.

    The landed lines are scanned once. They are written by record type, details already ``cut`` into their fields;
    the small tables are then cut from the folders of their own types.
    """
    root = work_dir(spark, job)
    line = drop_trailing_cr(F.col("value"))
    first = F.substring(line, 1, 1)
    tagged = lines.withColumns({"__line": line, "record_type": F.when(first.isin("H", "D", "T"), first).otherwise("other")})
    fields = cut(tagged, keep=["file_name", "line_no", "value", "record_type"])
    staged = fields.withColumn("value", F.when(F.col("record_type") != "D", F.col("value")))
    staged.write.partitionBy("record_type").parquet(f"{root}/lines")
    written = spark.read.schema(staged.schema).parquet(f"{root}/lines")

    def lines_of(record_type: str) -> FeedTables:
        return tables_of(written.where(F.col("record_type") == record_type).select("file_name", "line_no", "value"))

    small = {"header": lines_of("H").header, "trailer": lines_of("T").trailer, "unmatched": lines_of("other").unmatched}
    tables = {name: spark.read.parquet(path) for name, path in write_tables(small, root).items()}
    return tables | {"detail": written.where(F.col("record_type") == "D").select(*DETAIL_COLUMNS)}


def _load_pipe_feed(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    cut = partial(apply_delimited_layout, layout=PIPE_LAYOUTS["D"], col="__line")
    return _load_and_write(spark, read_table(spark, tables_dir, "pipe_feed_lines"), cut, pipe_feed_tables, "pipe-feed")


def load_fixed_width_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load landed fixed-width feed files; write header, detail, trailer and quarantine; return the details."""
    cut = partial(apply_width_layout, layout=FIXED_LAYOUTS["D"], col="__line")
    return _load_and_write(spark, read_table(spark, tables_dir, "fixed_feed_lines"), cut, fixed_feed_tables, "fixed-feed")["detail"]


def load_pipe_delimited_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load landed pipe-delimited feed files; write header, detail, trailer and quarantine; return the details."""
    return _load_pipe_feed(spark, tables_dir)["detail"]


def pipe_feed_headers_trailers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The header and trailer records that the load of the pipe-delimited feed writes, in one table."""
    tables = _load_pipe_feed(spark, tables_dir)
    both = tables["header"].withColumn("record_type", F.lit("H")).unionByName(
        tables["trailer"].withColumn("record_type", F.lit("T")), allowMissingColumns=True
    )
    return both.select("file_name", "line_no", "record_type", *(name for name, _ in HEADER_FIELDS + TRAILER_FIELDS))


def fixed_feed_field_profile(spark: SparkSession, tables_dir: str, layout: str = DETAIL_POSITIONS) -> DataFrame:
    """Per field of a JSON position layout: how often details leave it blank or cut it short, and its values.

    Equal values of a field are counted together first, so that common values do not cross the shuffle row by row.
    """
    fields = layouts_from_json(layout)["schema"].fields
    lines = read_table(spark, tables_dir, "fixed_feed_lines").withColumn("__line", drop_trailing_cr(F.col("value")))
    cut = slice_by_layout(_tagged(lines, "D"), layout, col="__line", keep=[])
    values = cut.unpivot([], [f.name for f in fields], "field", "value").groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    positions = spark.createDataFrame([(f.name, f.start, f.length) for f in fields], "field string, start int, length int")
    filled = F.when(F.trim("value") != "", F.col("value"))

    def rows_where(test: Column) -> Column:
        return F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0))

    return positions.join(values, "field", "left").groupBy("field", "start", "length").agg(
        rows_where(F.lit(True)).alias("records"),
        rows_where(F.trim("value") == "").alias("blank"),
        rows_where(F.char_length("value") < F.col("length")).alias("cut_short"),
        F.count(filled).alias("distinct_values"),
        F.min(filled).alias("min_value"),
        F.max(filled).alias("max_value"),
    )


def double_printed_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements with two or more detail records in both feeds together; a line landed twice counts once."""
    columns = ["file_name", "line_no", "usid", "rprnt_ind"]
    fixed = fixed_feed_tables(read_table(spark, tables_dir, "fixed_feed_lines")).detail
    piped = pipe_feed_tables(read_table(spark, tables_dir, "pipe_feed_lines")).detail
    fixed, piped = (d.select(*columns).where("usid <> ''").dropDuplicates(["file_name", "line_no"]) for d in (fixed, piped))
    by_file = fixed.union(piped).groupBy("usid", "file_name").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("rprnt_ind") == "Y").alias("reprints")
    )
    by_statement = by_file.groupBy("usid").agg(
        F.sum("records").alias("records"), F.count(F.lit(1)).alias("files"), F.sum("reprints").alias("reprints")
    )
    return by_statement.where("records > 1")


def publish_validated_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the details of all files whose trailer agrees with them, as Avro in the target schema.

    Fields go to the target columns by position. The lines of rejected files are written apart.
    """
    root = work_dir(spark, "published")
    published = []
    for name, check, tables_of in (
        ("fixed_feed_lines", fixed_feed_trailer_check, fixed_feed_tables),
        ("pipe_feed_lines", pipe_feed_trailer_check, pipe_feed_tables),
    ):
        lines = read_table(spark, tables_dir, name)
        check(spark, tables_dir).select("file_name", "matches").write.parquet(f"{root}/checks/{name}")
        good = spark.read.parquet(f"{root}/checks/{name}").where("matches").select("file_name")
        lines.join(good, "file_name", "left_anti").write.parquet(f"{root}/rejected/{name}")
        details = tables_of(lines.join(good, "file_name", "left_semi")).detail.dropDuplicates(["file_name", "line_no"])
        published.append(rename(details.select(*(field for field, _ in DETAIL_FIELDS)), TARGET_FIELDS))
    path = write_tables({"statements": published[0].union(published[1])}, root, fmt=AVRO)["statements"]
    return read_avro(spark, path)


def quarantined_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-width feed lines that are empty or of no known record type, with the reason."""
    return unmatched_lines(read_table(spark, tables_dir, "fixed_feed_lines")).select(
        "file_name", "line_no", "value", "reason"
    )


def fixed_feed_trailer_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fixed-width file: detail lines present, the trailer's two-digit count, and whether they agree."""
    count = F.substring("__line", 2, 2)
    return trailer_reconciliation(
        read_table(spark, tables_dir, "fixed_feed_lines"), F.when(count.rlike(r"^[0-9]{2}\z"), count.cast("int"))
    )


def pipe_feed_trailer_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pipe-delimited file: detail lines present, the trailer's count token, and whether they agree."""
    token = F.trim(F.get(F.split("__line", r"\|"), F.lit(1)))
    return trailer_reconciliation(read_table(spark, tables_dir, "pipe_feed_lines"), digits_to_int(token))


def fixed_feed_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The header record of every landed fixed-width file (title and date, still text)."""
    lines = read_table(spark, tables_dir, "fixed_feed_lines").withColumn("__line", drop_trailing_cr(F.col("value")))
    return apply_width_layout(_tagged(lines, "H"), FIXED_LAYOUTS["H"], col="__line")


def fixed_feed_trailers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trailer record of every landed fixed-width file: declared detail count and header/trailer count."""
    return fixed_feed_tables(read_table(spark, tables_dir, "fixed_feed_lines")).trailer


def _tagged(lines: DataFrame, tag: str) -> DataFrame:
    """Lines whose cleaned text starts with ``tag``."""
    return lines.filter(F.substring("__line", 1, 1) == tag)


def statement_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements per print site and dispatch day, with each site's running total over days.

    Copies of a line count once: only the three fields used are carried into the de-duplication shuffle. The NULL
    day (dispatch time not a valid date) sorts first in a site.
    """
    lines = read_table(spark, tables_dir, "fixed_feed_lines")
    detail = fixed_feed_tables(lines).detail
    per_line = detail.select(
        "file_name",
        "line_no",
        "prnt_site",
        strict_date(F.substring("dspch_dttime", 1, 8), "yyyyMMdd").alias("dispatch_date"),
        digits_to_int(F.col("actual_statement_count")).alias("statements"),
    ).dropDuplicates(["file_name", "line_no"])
    per_day = per_line.groupBy("prnt_site", "dispatch_date").agg(
        F.count(F.lit(1)).alias("n_details"),
        F.coalesce(F.sum("statements"), F.lit(0)).cast("long").alias("total_statements"),
    )
    # Split points come from the detail scan, so sampling does not re-run the de-duplication and grouping.
    day_keys = [F.col("prnt_site"), strict_date(F.substring("dspch_dttime", 1, 8), "yyyyMMdd")]
    points = sample_split_points(detail, day_keys, default_buckets(detail))
    run = running_aggregate(
        per_day, ["prnt_site"], [F.col("dispatch_date")], {"running_statements": "total_statements"}, split_points=points
    )
    return run.select(
        "prnt_site", "dispatch_date", "n_details", "total_statements",
        F.col("running_statements").cast("long").alias("running_statements"),
    )


def scrubbed_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed fixed-width lines with every character outside printable ASCII replaced by a space."""
    lines = read_table(spark, tables_dir, "fixed_feed_lines")
    return lines.select("file_name", "line_no", scrub_non_printable("value").alias("value"))


def pipe_lines_without_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pipe-delimited lines without their one-character record tag."""
    lines = read_table(spark, tables_dir, "pipe_feed_lines")
    return lines.select("file_name", "line_no", skip_prefix("value", 1).alias("value"))


def typed_fixed_feed_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-width details cut as in the load, with counts as int and times as timestamps (NULL when invalid)."""
    lines = read_table(spark, tables_dir, "fixed_feed_lines").withColumn("__line", drop_trailing_cr(F.col("value")))
    detail = apply_width_layout(_tagged(lines, "D"), TYPED_DETAIL_LAYOUT, col="__line")
    return detail.select(
        "file_name", "line_no", "run_id", "prnt_job_id", "prnt_site", "rov_dttime", "dspch_dttime",
        "actual_statement_count", "phys_pg_cnt", "logic_pg_cnt",
    )


_FIXED_DETAIL_SELECT = """
  SELECT file_name, line_no,
    trim(substring(v, 2, 8)) AS run_id, trim(substring(v, 10, 13)) AS adf_job_id,
    trim(substring(v, 23, 14)) AS rov_dttime, trim(substring(v, 37, 24)) AS prnt_strem,
    trim(substring(v, 61, 2)) AS orgnl_stmt_ent, trim(substring(v, 63, 7)) AS prnt_job_id,
    trim(substring(v, 70, 6)) AS prnt_site, trim(substring(v, 76, 5)) AS actual_statement_count,
    trim(substring(v, 81, 1)) AS rprnt_ind, '' AS ongnl_prnt_job_id,
    trim(substring(v, 82, 14)) AS dspch_dttime, trim(substring(v, 96, 3)) AS job_doc_id,
    trim(substring(v, 99, 20)) AS usid, trim(substring(v, 119, 2)) AS phys_pg_cnt,
    trim(substring(v, 121, 2)) AS logic_pg_cnt
"""

FIXED_FEED_DETAILS_SQL = f"""
WITH l AS (SELECT file_name, line_no, regexp_replace(value, '\\r$', '') AS v FROM fixed_feed_lines)
{_FIXED_DETAIL_SELECT}
FROM l WHERE substring(v, 1, 1) = 'D'
"""

PIPE_FEED_DETAILS_SQL = """
WITH l AS (SELECT file_name, line_no, string_split(regexp_replace(value, '\\r$', ''), '|') AS t
           FROM pipe_feed_lines WHERE substring(regexp_replace(value, '\\r$', ''), 1, 1) = 'D')
SELECT file_name, line_no,
  trim(t[2]) AS run_id, trim(t[3]) AS adf_job_id, trim(t[4]) AS rov_dttime, trim(t[5]) AS prnt_strem,
  trim(t[6]) AS orgnl_stmt_ent, trim(t[7]) AS prnt_job_id, trim(t[8]) AS prnt_site,
  trim(t[9]) AS actual_statement_count, trim(t[10]) AS rprnt_ind, trim(t[11]) AS ongnl_prnt_job_id,
  trim(t[12]) AS dspch_dttime, trim(t[13]) AS job_doc_id, trim(t[14]) AS usid,
  trim(t[15]) AS phys_pg_cnt, trim(t[16]) AS logic_pg_cnt
FROM l
"""

QUARANTINED_LINES_SQL = """
WITH l AS (SELECT *, regexp_replace(value, '\\r$', '') AS v FROM fixed_feed_lines)
SELECT file_name, line_no, value, CASE WHEN v = '' THEN 'empty' ELSE 'unknown_type' END AS reason
FROM l WHERE v = '' OR substring(v, 1, 1) NOT IN ('H', 'D', 'T')
"""

FIXED_TRAILER_CHECK_SQL = """
WITH d AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, regexp_replace(value, '\\r$', '') AS v
           FROM fixed_feed_lines),
t AS (SELECT file_name, arg_max(CASE WHEN regexp_matches(substring(v, 2, 2), '^[0-9]{2}$')
                                     THEN CAST(substring(v, 2, 2) AS INTEGER) END, line_no) AS trailer_count
      FROM d WHERE substring(v, 1, 1) = 'T' GROUP BY file_name),
c AS (SELECT file_name, count(*) FILTER (WHERE substring(v, 1, 1) = 'D') AS detail_lines FROM d GROUP BY file_name)
SELECT c.file_name, CAST(c.detail_lines AS BIGINT) AS detail_lines, t.trailer_count,
       coalesce(t.trailer_count = c.detail_lines % 100, false) AS matches
FROM c LEFT JOIN t USING (file_name)
"""

PIPE_TRAILER_CHECK_SQL = """
WITH d AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, regexp_replace(value, '\\r$', '') AS v
           FROM pipe_feed_lines),
t AS (SELECT file_name,
             arg_max(CASE WHEN regexp_matches(trim(string_split(v, '|')[2]), '^[0-9]+$')
                          THEN TRY_CAST(trim(string_split(v, '|')[2]) AS INTEGER) END, line_no) AS trailer_count
      FROM d WHERE substring(v, 1, 1) = 'T' GROUP BY file_name),
c AS (SELECT file_name, count(*) FILTER (WHERE substring(v, 1, 1) = 'D') AS detail_lines FROM d GROUP BY file_name)
SELECT c.file_name, CAST(c.detail_lines AS BIGINT) AS detail_lines, t.trailer_count,
       coalesce(t.trailer_count = c.detail_lines % 100, false) AS matches
FROM c LEFT JOIN t USING (file_name)
"""

FIXED_FEED_HEADERS_SQL = """
WITH l AS (SELECT file_name, line_no, regexp_replace(value, '\\r$', '') AS v FROM fixed_feed_lines)
SELECT file_name, line_no, trim(substring(v, 2, 22)) AS file_title, trim(substring(v, 24, 8)) AS file_date
FROM l WHERE substring(v, 1, 1) = 'H'
"""

STATEMENT_RUNNING_TOTALS_SQL = f"""
WITH l AS (SELECT file_name, line_no, regexp_replace(any_value(value), '\\r$', '') AS v
           FROM fixed_feed_lines GROUP BY file_name, line_no),
d AS ({_FIXED_DETAIL_SELECT} FROM l WHERE substring(v, 1, 1) = 'D'),
g AS (SELECT prnt_site,
             CASE WHEN regexp_matches(substring(dspch_dttime, 1, 8), '^[0-9]{{8}}$')
                  THEN try_strptime(substring(dspch_dttime, 1, 8), '%Y%m%d')::DATE END AS dispatch_date,
             count(*) AS n_details,
             coalesce(sum(CASE WHEN regexp_matches(actual_statement_count, '^[0-9]{{1,5}}$')
                               THEN CAST(actual_statement_count AS BIGINT) END), 0) AS total_statements
      FROM d GROUP BY 1, 2)
SELECT prnt_site, dispatch_date, CAST(n_details AS BIGINT) AS n_details, CAST(total_statements AS BIGINT) AS total_statements,
       CAST(sum(total_statements) OVER (PARTITION BY prnt_site ORDER BY dispatch_date ASC NULLS FIRST
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_statements
FROM g
"""

SCRUBBED_LINES_SQL = """
SELECT file_name, line_no, regexp_replace(value, '[^\\x20-\\x7E]', ' ', 'g') AS value FROM fixed_feed_lines
"""

PIPE_LINES_WITHOUT_TAG_SQL = """
SELECT file_name, line_no, substring(value, 2) AS value FROM pipe_feed_lines
"""

TYPED_DETAILS_SQL = f"""
WITH l AS (SELECT file_name, line_no, regexp_replace(value, '\\r$', '') AS v FROM fixed_feed_lines),
d AS ({_FIXED_DETAIL_SELECT} FROM l WHERE substring(v, 1, 1) = 'D')
SELECT file_name, line_no, run_id, prnt_job_id, prnt_site,
  CASE WHEN regexp_matches(rov_dttime, '^[0-9]{{14}}$') THEN try_strptime(rov_dttime, '%Y%m%d%H%M%S') END AS rov_dttime,
  CASE WHEN regexp_matches(dspch_dttime, '^[0-9]{{14}}$') THEN try_strptime(dspch_dttime, '%Y%m%d%H%M%S') END AS dspch_dttime,
  CASE WHEN regexp_matches(actual_statement_count, '^[+-]?[0-9]+$') THEN TRY_CAST(actual_statement_count AS INTEGER) END AS actual_statement_count,
  CASE WHEN regexp_matches(phys_pg_cnt, '^[+-]?[0-9]+$') THEN TRY_CAST(phys_pg_cnt AS INTEGER) END AS phys_pg_cnt,
  CASE WHEN regexp_matches(logic_pg_cnt, '^[+-]?[0-9]+$') THEN TRY_CAST(logic_pg_cnt AS INTEGER) END AS logic_pg_cnt
FROM d
"""

FIXED_FEED_TRAILERS_SQL = """
WITH l AS (SELECT file_name, line_no, regexp_replace(value, '\\r$', '') AS v FROM fixed_feed_lines)
SELECT file_name, line_no, trim(substring(v, 2, 2)) AS total_logical_records, trim(substring(v, 4, 1)) AS rec_cnt_head_trail
FROM l WHERE substring(v, 1, 1) = 'T'
"""

PIPE_HEADERS_TRAILERS_SQL = """
WITH l AS (SELECT file_name, line_no, string_split(regexp_replace(value, '\\r$', ''), '|') AS t, substring(value, 1, 1) AS record_type
           FROM pipe_feed_lines WHERE substring(value, 1, 1) IN ('H', 'T'))
SELECT file_name, line_no, record_type, CASE WHEN record_type = 'H' THEN trim(t[2]) END AS file_title,
  CASE WHEN record_type = 'H' THEN trim(t[3]) END AS file_date, CASE WHEN record_type = 'T' THEN trim(t[2]) END AS total_logical_records,
  CASE WHEN record_type = 'T' THEN trim(t[3]) END AS rec_cnt_head_trail
FROM l
"""

FIELD_PROFILE_SQL = "WITH l AS (SELECT regexp_replace(value, '\\r$', '') AS v FROM fixed_feed_lines WHERE value LIKE 'D%')" + " UNION ALL ".join(
    f"""
SELECT '{f.name}' AS field, {f.start} AS start, {f.length} AS length, count(*) AS records, count(*) FILTER (WHERE trim(x) = '') AS blank,
  count(*) FILTER (WHERE length(x) < {f.length}) AS cut_short, count(DISTINCT x) FILTER (WHERE trim(x) <> '') AS distinct_values,
  min(x) FILTER (WHERE trim(x) <> '') AS min_value, max(x) FILTER (WHERE trim(x) <> '') AS max_value
FROM (SELECT substring(v, {f.start}, {f.length}) AS x FROM l)"""
    for f in layouts_from_json(DETAIL_POSITIONS)["schema"].fields
)

DOUBLE_PRINTS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (file_name, line_no) file_name, usid, rprnt_ind FROM ({FIXED_FEED_DETAILS_SQL})
           UNION ALL SELECT * FROM (SELECT DISTINCT ON (file_name, line_no) file_name, usid, rprnt_ind FROM ({PIPE_FEED_DETAILS_SQL})))
SELECT usid, count(*) AS records, count(DISTINCT file_name) AS files, count(*) FILTER (WHERE rprnt_ind = 'Y') AS reprints
FROM d WHERE usid <> '' GROUP BY usid HAVING count(*) > 1
"""

PUBLISHED_STATEMENTS_SQL = " UNION ALL ".join(
    f"""
SELECT {', '.join(f'{field} AS {target}' for (field, _), target in zip(DETAIL_FIELDS, TARGET_FIELDS, strict=True))}
FROM (SELECT DISTINCT ON (file_name, line_no) * FROM ({details}))
WHERE file_name IN (SELECT file_name FROM ({check}) WHERE matches)"""
    for details, check in ((FIXED_FEED_DETAILS_SQL, FIXED_TRAILER_CHECK_SQL), (PIPE_FEED_DETAILS_SQL, PIPE_TRAILER_CHECK_SQL))
)


def piped_feed_as_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pipe-delimited files as lines of the fixed-width feed, with correct trailers, for systems that read only that.

    Writes one text file for each landed file. Details that lack a field or hold one too long for its width are set aside.
    """
    root = work_dir(spark, "piped-as-fixed")
    landed = read_table(spark, tables_dir, "pipe_feed_lines").dropDuplicates(["file_name", "line_no"])
    lines = landed.select("file_name", "line_no", drop_trailing_cr(F.col("value")).alias("__line"))
    is_header, is_detail = (F.substring("__line", 1, 1) == tag for tag in "HD")
    fields = apply_delimited_layout(lines.where(is_detail), PIPE_LAYOUTS["D"], col="__line", keep=["file_name", "line_no", "__line"])
    fits = reduce(and_, [F.coalesce(F.char_length(name) <= width, F.lit(False)) for name, width in DETAIL_FIELDS])
    padded = F.concat(F.lit("D"), *(F.rpad(name, width, " ") for name, width in DETAIL_FIELDS))
    fields.select("file_name", "line_no", F.when(fits, padded).alias("value"), F.when(~fits, F.col("__line")).alias("unfit")).write.parquet(f"{root}/cut")
    cut = spark.read.parquet(f"{root}/cut")
    cut.where("value IS NULL").select("file_name", "line_no", F.col("unfit").alias("value")).write.parquet(f"{root}/unfit")
    details = cut.where("value IS NOT NULL").select("file_name", "line_no", "value")

    files = lines.groupBy("file_name").agg(F.min_by(F.when(is_header, F.col("__line")), F.when(is_header, F.col("line_no"))).alias("header"))
    counted = files.join(details.groupBy("file_name").agg(F.count("*").alias("n")), "file_name", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    token = lambda i: F.coalesce(F.trim(F.get(F.split("header", r"\|"), F.lit(i))), F.lit(""))
    header = F.concat(F.lit("H"), *(F.rpad(token(i + 1), width, " ") for i, (_, width) in enumerate(HEADER_FIELDS)))
    trailer = F.concat(F.lit("T"), F.lpad((F.col("n") % 100).cast("string"), 2, "0"), F.lit("2"))
    ends = F.array(F.struct(F.lit(1).cast("long").alias("line_no"), header.alias("value")), F.struct((F.col("n") + 2).alias("line_no"), trailer.alias("value")))
    numbered = running_aggregate(details, ["file_name"], ["line_no"], count_as="position")
    whole = numbered.select("file_name", (F.col("position") + 1).alias("line_no"), "value").union(counted.select("file_name", F.inline(ends)))
    whole.write.parquet(f"{root}/lines")

    written = spark.read.parquet(f"{root}/lines")
    in_order = written.repartition("file_name").sortWithinPartitions("file_name", "line_no")
    in_order.select("file_name", "value").write.partitionBy("file_name").text(f"{root}/files")
    return written


PIPED_AS_FIXED_SQL = f"""
WITH l AS (SELECT DISTINCT file_name, line_no, CASE WHEN suffix(value, chr(13)) THEN left(value, -1) ELSE value END AS line FROM pipe_feed_lines),
  t AS (SELECT *, string_split(line, '|') AS t FROM l),
  d AS (SELECT file_name, line_no, 'D' || {" || ".join(f"rpad(trim(t[{i + 2}], ' '), {w}, ' ')" for i, (_, w) in enumerate(DETAIL_FIELDS))} AS value
    FROM t WHERE line[1] = 'D' AND len(t) > 15 AND {" AND ".join(f"length(trim(t[{i + 2}], ' ')) <= {w}" for i, (_, w) in enumerate(DETAIL_FIELDS))}),
  h AS (SELECT file_name, arg_min(t, line_no) FILTER (line[1] = 'H') AS t FROM t GROUP BY file_name),
  n AS (SELECT file_name, h.t, (SELECT count(*) FROM d WHERE d.file_name = h.file_name) AS n FROM h)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) + 1 AS line_no, value FROM d
UNION ALL SELECT file_name, 1, 'H' || rpad(coalesce(trim(t[2], ' '), ''), 22, ' ') || rpad(coalesce(trim(t[3], ' '), ''), 8, ' ') FROM n
UNION ALL SELECT file_name, n + 2, 'T' || lpad(CAST(n % 100 AS VARCHAR), 2, '0') || '2' FROM n
"""
