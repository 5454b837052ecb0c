"""Plan checks: no Python evaluation, windows split by bucket, pruned scans, folder pruning."""

from __future__ import annotations

import re

import pytest

from feedframe.plans import check_runs, ledger_loads, ledger_steps, print_feeds, quotes, staff


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def staff_positions(spark, tables_dir):
    """The ranking and positioning that the salary windows write out before their neighbour joins."""
    from pyspark.sql import functions as F

    from feedframe.operators.ordered import running_aggregate, value_ranks
    from feedframe.session import read_table

    people = read_table(spark, tables_dir, "staff")
    ranked = value_ranks(people, ["department"], ["salary"])
    return running_aggregate(ranked, ["department"], [F.col("salary"), F.col("staff_id")], count_as="row_num")


ORDERED_JOBS = [
    ledger_steps.ledger_running_totals,
    ledger_steps.ledger_running_balance,
    staff_positions,
    quotes.quote_global_rank,
    ledger_loads.ledger_control_records,
    print_feeds.statement_running_totals,
]


@pytest.mark.parametrize("job", ORDERED_JOBS, ids=[j.__name__ for j in ORDERED_JOBS])
def test_windows_run_per_bucket_or_over_bucket_totals(spark, sf_dir, job):
    plan = job(spark, sf_dir)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "EvalPython" not in text
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", text)
    assert windows, text
    for spec in windows:
        assert "__b" in spec or "__g" in spec, spec


def test_projection_reaches_the_scan(spark, sf_dir):
    plan = _plan(ledger_steps.split_step_codes(spark, sf_dir))
    assert "ReadSchema: struct<entry_id:bigint,step_col:string>" in plan


def test_partition_filters_reach_the_folders(spark, sf_dir):
    plan = _plan(check_runs.read_partitioned_runs(spark, sf_dir))
    assert "PartitionFilters: [" in plan and "occ_id" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_record_types_come_from_one_filter_each(spark, sf_dir):
    plan = _plan(print_feeds.fixed_feed_headers(spark, sf_dir))
    assert plan.count("Scan parquet") == 1 and "Exchange" not in plan
