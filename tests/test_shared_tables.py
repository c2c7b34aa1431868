"""Shared published tables: built once, rebuilt after a delivery, counted while they are written."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.plans import context
from tillroll.sources.tables import read_line_removals, read_retail_lines

from .compare import assert_same_rows
from .conftest import data_dir


def _rows(df):
    return df.columns, df.collect()


def _copy(name: str) -> str:
    folder = tempfile.mkdtemp(prefix="tables-")
    for table in ("retail_lines", "line_removals", "retail_csv_text"):
        shutil.copy(os.path.join(data_dir(name), f"{table}.parquet"), folder)
    return folder


def test_counts_taken_while_writing_equal_a_recount(spark):
    path = data_dir("odd")
    raw, removals = read_retail_lines(spark, path), read_line_removals(spark, path)

    def recount():
        return cleaning.clean_row_counts(raw, removals).first().asDict() | cleaning.customer_id_report(raw).first().asDict()

    assert context.cleaning_report(spark, path).first().asDict() == recount()
    raw = raw.union(raw.limit(3).withColumn("customer_id", F.lit("12a")))  # made-up ids that are no numbers
    expected = recount()
    assert expected["customer_ids_set_null"] == 3
    clean, counts = cleaning.build_and_count(raw, removals)
    rows = len(clean.collect())
    # As after a task that ran twice: the observed number isn't that of the rows written.
    assert counts(rows + 1) == counts(rows) == expected


def test_clean_table_follows_its_inputs_at_one_place(spark):
    path = _copy("sf0.001")
    first = context.clean_table(spark, path)
    assert context.clean_table(spark, path).current() == first.current()
    rows = context.clean_lines(spark, path).count()
    line = read_retail_lines(spark, path).limit(1).withColumn("description", F.lit("delivered later"))
    more = read_retail_lines(spark, path).union(line).toPandas()
    spark.createDataFrame(more, read_retail_lines(spark, path).schema).coalesce(1).write.parquet(os.path.join(path, "new"))
    file = next(f for f in os.listdir(os.path.join(path, "new")) if f.endswith(".parquet"))
    os.replace(os.path.join(path, "new", file), os.path.join(path, "retail_lines.parquet"))
    assert context.clean_lines(spark, path).count() == rows + 1
    second = context.clean_table(spark, path)
    assert (second.base, second.current().number) == (first.base, 2)


def test_removed_lines_are_gone_from_the_published_table(spark):
    path = data_dir("odd")
    removals = read_line_removals(spark, path)
    report = context.remove_lines(spark, path)
    table = context.published(spark, path, "lines_under_removal", context.month_part())
    raw = read_retail_lines(spark, path)
    expected = cleaning.build_clean_lines(raw, removals)
    assert_same_rows(*_rows(table.read()), *_rows(expected), "published lines")
    distinct = cleaning.distinct_lines(cleaning.standardise_lines(raw))
    assert_same_rows(*_rows(report), *_rows(cleaning.line_removal_report(distinct, removals)), "report")
