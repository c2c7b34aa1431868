"""How the clean line table is published."""

from __future__ import annotations

import os

from pyspark.sql.classic.dataframe import DataFrame

from tillroll.plans import context
from tillroll.sources.tables import LINE_REMOVALS_SCHEMA

from .test_dealt_lines import _raw


def test_published_lines_are_written_without_a_second_shuffle(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    _raw(spark).write.parquet(os.path.join(folder, "retail_lines.parquet"))
    spark.createDataFrame([], LINE_REMOVALS_SCHEMA).write.parquet(os.path.join(folder, "line_removals.parquet"))
    shuffled = []
    monkeypatch.setattr(DataFrame, "hint", lambda rows, *names: shuffled.append(names) or rows)
    version = context.clean_table(spark, folder).current()
    assert len(version.parts) == 3 and context.clean_lines(spark, folder).count() == 5
    assert not shuffled
