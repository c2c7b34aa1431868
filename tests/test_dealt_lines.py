"""Lines are dealt to tasks before they are grouped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.sources.sinks import materialise
from tillroll.sources.tables import LINE_REMOVALS_SCHEMA, RAW_LINE_SCHEMA


def _raw(spark):
    """Made-up lines: an invoice over two months and countries, a copy, a guest and a line without a date."""
    day, later = dt.datetime(2021, 1, 31, 9), dt.datetime(2021, 2, 1, 9)
    loaded = dt.datetime(2021, 2, 2, tzinfo=dt.timezone.utc)
    rows = [("1", "10001", day, "7", "A"), ("1", "10001", day, "7", "A"), ("1", "10001", later, "7", "B"), ("1", "10002", later, "7", None),
            ("2", "10001", day, None, "A"), ("3", "10001", None, "x", "A")]
    lines = [(i, code, "THING", 2, when, None, customer, country, "f.csv", loaded) for i, code, when, customer, country in rows]
    return spark.createDataFrame(lines, RAW_LINE_SCHEMA).withColumn("unit_price", F.lit(1.5).cast("decimal(10,2)"))


def test_distinct_lines_are_not_grouped_before_the_shuffle(spark):
    removals = spark.createDataFrame([], LINE_REMOVALS_SCHEMA)
    plan = cleaning.build_clean_lines(_raw(spark), F.broadcast(removals))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan.split("REPARTITION_BY_COL")[1].split("Scan")[0]


def test_counts_are_right_though_lines_pass_twice(spark):
    removals = spark.createDataFrame([], LINE_REMOVALS_SCHEMA)
    clean, counts = cleaning.build_and_count(_raw(spark), removals)
    clean = materialise(clean, "counted_lines")
    assert counts(clean.count()) == {
        "raw_rows": 6, "distinct_rows": 5, "clean_rows": 5, "rows_removed": 1, "non_blank_customer_ids": 5, "customer_ids_set_null": 1,
    }
