"""The nightly refresh writes every table once and each re-reads to what was computed."""

from __future__ import annotations

import tempfile

import pytest

from tillroll.operators import sales
from tillroll.operators.cleaning import build_clean_lines
from tillroll.plans import nightly

from .compare import assert_same_rows
from .conftest import data_dir


@pytest.fixture(scope="module")
def refresh(spark):
    out = tempfile.mkdtemp(prefix="nightly-")
    path = data_dir("sf0.001")
    return path, {r["table"]: r for r in nightly.nightly_refresh(spark, path, out_dir=out).collect()}


def test_every_table_written_once(refresh):
    _, tables = refresh
    expected = {"export_lines", "export_quarantine", "clean_lines", "validation"}
    expected |= {f"reports/{name}" for name, _ in nightly.REPORTS}
    assert set(tables) == expected


def test_counts_match_the_files(spark, refresh):
    _, tables = refresh
    for name, row in tables.items():
        assert spark.read.parquet(row["path"]).count() == row["rows"], name


@pytest.mark.parametrize(
    "name,report", [("monthly_revenue", sales.monthly_revenue)]
)
def test_report_tables_equal_reports_of_the_published_clean_table(spark, refresh, name, report):
    _, tables = refresh
    clean = spark.read.parquet(tables["clean_lines"]["path"])
    expected = report(clean)
    stored = spark.read.parquet(tables[f"reports/{name}"]["path"])
    assert_same_rows(stored.columns, stored.collect(), expected.columns, expected.collect(), name)


def test_reports_are_not_refreshed_from_a_faulty_clean_table(spark, monkeypatch, tmp_path):
    def twice(raw, removals):
        clean = build_clean_lines(raw, removals)
        return clean.union(clean)

    monkeypatch.setattr(nightly, "build_clean_lines", twice)
    with pytest.raises(ValueError, match="remaining_duplicates"):
        nightly.nightly_refresh(spark, data_dir("sf0.001"), out_dir=str(tmp_path))
    assert (tmp_path / "validation").exists() and not (tmp_path / "reports").exists()
