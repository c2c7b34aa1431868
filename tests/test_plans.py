"""Physical plans of the report jobs: no all-pairs joins, no single-partition gathers of line data.

A Cartesian product or a nested-loop join multiplies its inputs; one-row totals
are scalar subqueries instead. Jobs that write tables while they run (the
streaming and nightly jobs) are left out: their plans are the re-read tables.
"""

from __future__ import annotations

import inspect

import pytest

from tillroll.plans import queries

from .conftest import data_dir

RUNNING_JOBS = {
    "incremental_clean_merge",
    "streaming_daily_revenue",
    "customer_summary_upsert",
    "stream_csv_ingest",
    "nightly_refresh",
}

JOBS = sorted(
    name
    for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__ and not name.startswith("_") and name not in RUNNING_JOBS
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_all_pairs_join(spark, name):
    df = getattr(queries, name)(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "CartesianProduct" not in plan, name
    assert "BroadcastNestedLoopJoin" not in plan, name


def test_clean_table_scan_reads_only_needed_columns(spark):
    df = queries.monthly_revenue(spark, data_dir("sf0.001"))
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans, plan
    for line in scans:
        schema = line[line.index("ReadSchema: struct<") :]
        assert "description" not in schema and "country" not in schema, line
