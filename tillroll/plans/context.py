"""Published tables that the jobs share.

The clean line table is the base of nearly every report. It lies at one place
for each input folder, below the cluster's shared folder, so all sessions see
the same table. It is built anew when the delivered tables have changed since.
Reports read its files, so a lost executor costs a re-read and not the
de-duplication.
"""

from __future__ import annotations

import hashlib
import posixpath
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import months_index
from ..operators.cleaning import add_line_fields, build_and_count, distinct_lines, line_removal_report, removal_keys, standardise_lines
from ..sources import csv_lines
from ..sources.published import PublishedTable
from ..sources.sinks import shared_dir
from ..sources.tables import LINE_REMOVALS, RETAIL_CSV_TEXT, RETAIL_LINES, read_csv_text, read_line_removals, read_retail_lines, table_path

_lock = threading.Lock()
# Frames of published versions, so that their files are listed once in a session.
_frames: dict[str, tuple[SparkSession, int, DataFrame]] = {}


def published(spark: SparkSession, data_dir: str, name: str, part: F.Column) -> PublishedTable:
    """The published table ``name`` that belongs to the input folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    folder = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    place = hashlib.sha256(folder.encode()).hexdigest()[:16]
    return PublishedTable(spark, posixpath.join(shared_dir(spark), "tillroll", "published", place, name), part)


def _state(spark: SparkSession, data_dir: str, *names: str) -> list[list[int]]:
    """Bytes, files and last change of each input table: differs after every delivery."""
    out = []
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        size = fs.getContentSummary(path)
        out.append([size.getLength(), size.getFileCount(), fs.getFileStatus(path).getModificationTime()])
    return out


def _up_to_date(table: PublishedTable, inputs: tuple[str, ...], data_dir: str, build, dealt: bool = False) -> PublishedTable:
    """Publish the table with ``build`` unless its current version was made from the same inputs."""
    with _lock:
        state = _state(table.spark, data_dir, *inputs)
        version = table.current()
        if version is None or version.facts.get("inputs") != state:
            rows, facts = build()
            table.replace(rows, lambda written: facts(written) | {"inputs": state}, dealt)
    return table


def month_part() -> F.Column:
    """Part of the clean table that a line belongs to: its invoice month."""
    return months_index("invoice_date")


def clean_table(spark: SparkSession, data_dir: str) -> PublishedTable:
    """The published clean line table of the tables in ``data_dir``."""

    def build():
        return build_and_count(read_retail_lines(spark, data_dir), read_line_removals(spark, data_dir))

    table = published(spark, data_dir, "clean_lines", month_part())
    return _up_to_date(table, (RETAIL_LINES, LINE_REMOVALS), data_dir, build, dealt=True)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the published clean line table."""
    table = clean_table(spark, data_dir)
    version = table.current()
    known = _frames.get(table.base)
    if known is None or known[0] is not spark or known[1] != version.number:
        known = _frames[table.base] = (spark, version.number, table.read(version))
    return known[2]


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts taken while the clean table was written: one row."""
    facts = clean_table(spark, data_dir).current().facts
    names = ("raw_rows", "distinct_rows", "clean_rows", "rows_removed", "non_blank_customer_ids", "customer_ids_set_null")
    return spark.createDataFrame([tuple(facts[n] for n in names)], ", ".join(f"{n} long" for n in names))


def remove_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the removal requests to published lines; what each request removed.

    The distinct lines are published with all that was delivered. The lines that
    requests name are then deleted there, which rewrites the months that hold
    them and no others.
    """
    table = published(spark, data_dir, "lines_under_removal", month_part())
    table.replace(add_line_fields(distinct_lines(standardise_lines(read_retail_lines(spark, data_dir)))), dealt=True)
    removals, before = read_line_removals(spark, data_dir), table.read()
    table.delete(removal_keys(removals))
    return line_removal_report(before, removals)


def export_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(raw lines, quarantined lines) of the CSV exports: two parts of one table, parsed and written once."""
    table = published(spark, data_dir, "export_lines", F.col("good"))

    def build():
        return csv_lines.parse_csv_lines(read_csv_text(spark, data_dir)), lambda written: {"lines": written}

    _up_to_date(table, (RETAIL_CSV_TEXT,), data_dir, build)
    good, bad = table.read(parts=["true"]), table.read(parts=["false"])
    return good.select(*csv_lines.PARSED_COLUMNS), bad.select(*csv_lines.QUARANTINE_COLUMNS)
