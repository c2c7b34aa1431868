"""How deliveries are audited."""

from __future__ import annotations

from tillroll.operators import deliveries

from .test_dealt_lines import _raw


def test_deliveries_are_grouped_after_one_shuffle(spark):
    audit = deliveries.delivery_audit(_raw(spark))
    plan = audit._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan.split("REPARTITION_BY_COL")[1]
    assert plan.count("Exchange") == 2  # the other one holds a row for each file
    assert [tuple(r) for r in audit.collect()] == [("f.csv", 6, 5, 0, 1, 2)]
