"""Staff salary analytics: rankings within departments, department statistics, top earners, code recoding.

Departments are compared exactly (``Sales``, ``sales`` and ``Sales `` are different groups; NULL is one group).
One department dominates the table, so every per-department ordering is computed with range-bucketed running
counts rather than one window partition per department.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedframe.operators.columns import recode
from feedframe.operators.neighbours import with_neighbours
from feedframe.operators.ordered import (
    default_buckets,
    ntile_of,
    running_aggregate,
    sample_split_points,
    value_ranks,
)
from feedframe.operators.windows import group_max_first, group_summary, with_group_stats
from feedframe.session import read_table, work_dir

# Staff gender codes and their words; anything else is unknown.
GENDER_WORDS = {"M": "Male", "F": "Female"}


def salary_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department, in salary order (NULLs first, then staff_id): position, ranks, tiles and neighbours."""
    staff = read_table(spark, tables_dir, "staff").select("staff_id", "department", "salary")
    ranked = value_ranks(staff, ["department"], ["salary"])
    order = [F.col("salary"), F.col("staff_id")]
    # Split points come from the plain scan, so sampling does not re-run the ranking shuffles.
    points = sample_split_points(staff, [F.col("department"), *order], default_buckets(staff))
    pos = running_aggregate(ranked, ["department"], order, count_as="row_num", totals=True, split_points=points)
    # The neighbours' edge rows are read apart: write the positioned rows once so the ranking is not recomputed.
    staged = work_dir(spark, "salary-windows")
    pos.write.parquet(staged)
    neighbours = {"lag_salary": ("salary", -2), "lead_salary": ("salary", 2)}
    near = with_neighbours(spark.read.parquet(staged), ["department"], ["salary", "staff_id"], neighbours, split_points=points)
    return near.select(
        "staff_id", "department", "salary",
        F.col("row_num").cast("int").alias("row_num"),
        F.col("rank").cast("int").alias("rnk"),
        F.col("dense_rank").cast("int").alias("dense_rnk"),
        F.col("percent_rank").alias("pct_rank"),
        ntile_of(F.col("row_num"), F.col("row_num_total"), 2).alias("tile"),
        "cume_dist", "lag_salary", "lead_salary",
    )


def department_stats_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee row with the department's average, total, lowest and highest salary."""
    staff = read_table(spark, tables_dir, "staff").select("staff_id", "department", "salary")
    return with_group_stats(staff, "salary", ["department"])


def department_salary_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per department: average, total, lowest and highest salary."""
    return group_summary(read_table(spark, tables_dir, "staff"), "salary", ["department"])


def top_salary_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, the highest salary and the name of its earner (ties to the smallest staff_id)."""
    staff = read_table(spark, tables_dir, "staff")
    top = group_max_first(staff, ["country"], "salary", "employee_name", [("salary", False), ("staff_id", True)])
    return top.select("country", "max_salary", F.col("employee_name").alias("top_name"))


def top_paid_staff(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` best-paid employees, salary descending (NULLs last), then staff_id; ``pos`` is the place."""
    order = [F.col("salary").desc_nulls_last(), F.col("staff_id").asc()]
    top = read_table(spark, tables_dir, "staff").orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("pos"),
        "staff_id", "employee_name", "department", "salary",
    )


def recode_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender codes replaced by words in place; unlisted, empty and NULL codes become ``unknown``."""
    staff = read_table(spark, tables_dir, "staff")
    return recode(staff, "gender", GENDER_WORDS, "unknown").select("staff_id", "employee_name", "gender")


SALARY_WINDOWS_SQL = """
SELECT staff_id, department, salary,
  CAST(row_number() OVER w AS INTEGER) AS row_num,
  CAST(rank() OVER v AS INTEGER) AS rnk,
  CAST(dense_rank() OVER v AS INTEGER) AS dense_rnk,
  percent_rank() OVER v AS pct_rank,
  CAST(ntile(2) OVER w AS INTEGER) AS tile,
  cume_dist() OVER v AS cume_dist,
  lag(salary, 2) OVER w AS lag_salary,
  lead(salary, 2) OVER w AS lead_salary
FROM staff
WINDOW w AS (PARTITION BY department ORDER BY salary ASC NULLS FIRST, staff_id),
       v AS (PARTITION BY department ORDER BY salary ASC NULLS FIRST)
"""

DEPARTMENT_STATS_PER_ROW_SQL = """
SELECT staff_id, department, salary,
  avg(salary) OVER d AS avg_salary, CAST(sum(salary) OVER d AS BIGINT) AS sum_salary,
  min(salary) OVER d AS min_salary, max(salary) OVER d AS max_salary
FROM staff WINDOW d AS (PARTITION BY department)
"""

DEPARTMENT_SUMMARY_SQL = """
SELECT department, avg(salary) AS avg_salary, CAST(sum(salary) AS BIGINT) AS sum_salary,
  min(salary) AS min_salary, max(salary) AS max_salary
FROM staff GROUP BY department
"""

TOP_SALARY_PER_COUNTRY_SQL = """
SELECT country, max(salary) AS max_salary,
  arg_min(employee_name, (salary IS NULL, -salary, staff_id)) AS top_name
FROM staff GROUP BY country
"""

TOP_PAID_STAFF_SQL = """
SELECT CAST(row_number() OVER (ORDER BY salary DESC NULLS LAST, staff_id) AS INTEGER) AS pos,
  staff_id, employee_name, department, salary
FROM staff ORDER BY salary DESC NULLS LAST, staff_id LIMIT 100
"""

RECODE_GENDER_SQL = """
SELECT staff_id, employee_name,
  CASE WHEN gender = 'M' THEN 'Male' WHEN gender = 'F' THEN 'Female' ELSE 'unknown' END AS gender
FROM staff
"""
