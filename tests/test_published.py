"""Published tables: versions appear whole, deletes leave other parts alone."""

from __future__ import annotations

import os
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tillroll.sources.published import PublishedTable


@pytest.fixture
def table(spark):
    return PublishedTable(spark, os.path.join(tempfile.mkdtemp(prefix="published-"), "t"), F.col("month"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_delete_rewrites_only_the_parts_that_hold_the_rows(spark, table):
    rows = [(1, "a", 1.5), (1, "b", 2.0), (2, "a", None), (None, "c", 3.0), (None, None, 4.0)]
    table.replace(spark.createDataFrame(rows, "month int, code string, price double"))
    first = table.current()
    table.delete(spark.createDataFrame([("b",), ("zz",), (None,)], "code string"))
    second = table.current()
    assert _rows(table.read()) == sorted([r for r in rows if r[1] != "b"], key=str)
    assert first.parts.keys() == second.parts.keys() == {"1", "2", "none"}
    assert {k for k in first.parts if first.parts[k] != second.parts[k]} == {"1"}
    assert _rows(table.read(first)) == sorted(rows, key=str)
    table.delete(spark.createDataFrame([("a",)], "code string"))
    assert _rows(table.read()) == sorted([r for r in rows if r[1] in ("c", None)], key=str)
    table.delete(spark.createDataFrame([("a",)], "code string"))
    assert table.current().number == 3


def test_an_interrupted_write_leaves_the_version_before(spark, table):
    assert table.current() is None
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.createDataFrame([(1, "old")], "month int, code string"), lambda n: {"n": n})
    broken = spark.range(4).select(F.lit(1).alias("month"), F.raise_error(F.lit("stopped")).cast("string").alias("code"))
    with pytest.raises(Exception, match="stopped"):
        table.replace(broken)
    other_session = PublishedTable(spark.newSession(), table.base, F.col("month"))
    assert _rows(other_session.read()) == [(1, "old")]
    assert other_session.current().facts == {"n": 1}


def test_of_two_changes_to_one_version_one_fails(spark, table):
    table.replace(spark.createDataFrame([(1, "a"), (2, "b")], "month int, code string"))
    before = table.current()
    table.update(before, ["1"], spark.createDataFrame([(1, "x")], "month int, code string"))
    with pytest.raises(Py4JJavaError, match="exist"):
        table.update(before, ["2"], spark.createDataFrame([(2, "y")], "month int, code string"))
    assert _rows(table.read()) == [(1, "x"), (2, "b")]


def test_no_rows(spark, table):
    table.replace(spark.createDataFrame([], "month int, code string"))
    assert table.read().columns == ["month", "code"] and table.read().count() == 0
