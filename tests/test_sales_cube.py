"""Distinct counts of the sales cube at its wider levels."""

from __future__ import annotations

from tillroll.operators import cleaning, sales
from tillroll.sources.tables import LINE_REMOVALS_SCHEMA

from .test_dealt_lines import _raw


def test_cube_counts_an_invoice_over_several_months_once_at_wider_levels(spark):
    cube = sales.sales_cube(cleaning.build_clean_lines(_raw(spark), spark.createDataFrame([], LINE_REMOVALS_SCHEMA)))
    got = {tuple(r)[:7]: tuple(r)[8:] for r in cube.collect()}
    assert got["all", False, False, None, None, None, None] == (10, 3, 1)
    assert got["year", False, True, 2021, None, None, "10001"] == (6, 2, 1)
    assert got["month", False, True, 2021, 2, None, "10001"] == (2, 1, 1)
    assert got["all", True, False, None, None, None, None] == (2, 1, 1)
    assert got["month", True, True, None, None, "A", "10001"] == (2, 1, 0)
