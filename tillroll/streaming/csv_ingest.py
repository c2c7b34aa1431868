"""Load CSV export files into the raw line table as they arrive, exactly once.

Each micro-batch holds whole export files (lines of ``retail_csv_text``). Its
lines are parsed and judged as by :func:`tillroll.sources.csv_lines.parse_csv_lines`;
files already loaded by an earlier batch are skipped, good lines go to the
raw table and bad lines to the quarantine, both written as this batch's
partitions (a replayed batch replaces its own output).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.csv_lines import PARSED_COLUMNS, QUARANTINE_COLUMNS, parse_csv_lines, rows_flagged
from ..sources.tables import CSV_TEXT_SCHEMA
from .common import BATCH, file_stream, read_batches, run_available, write_batch_partition

RAW_SCHEMA = (
    "file_name string, line_no bigint, invoice_no string, stock_code string, description string, "
    "quantity int, invoice_date timestamp_ntz, unit_price decimal(10,2), customer_id string, country string, "
    f"{BATCH} bigint"
)
QUARANTINE_SCHEMA = f"file_name string, line_no bigint, line_text string, {BATCH} bigint"


def stream_csv_ingest(
    spark: SparkSession, exports: str, work_dir: str, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Ingest every export under ``exports``; return (raw lines, quarantined lines)."""
    raw_path = posixpath.join(work_dir, "raw")
    bad_path = posixpath.join(work_dir, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.dropDuplicates(["file_name", "line_no"])
        for path, schema in ((raw_path, RAW_SCHEMA), (bad_path, QUARANTINE_SCHEMA)):
            earlier = read_batches(spark, path, schema, before=batch_id).select("file_name").distinct()
            lines = lines.join(earlier, "file_name", "left_anti")
        parsed = parse_csv_lines(lines)
        write_batch_partition(rows_flagged(parsed, F.col("good"), PARSED_COLUMNS), raw_path, batch_id)
        write_batch_partition(rows_flagged(parsed, ~F.col("good"), QUARANTINE_COLUMNS), bad_path, batch_id)

    stream = file_stream(spark, exports, CSV_TEXT_SCHEMA, max_files_per_trigger)
    run_available(stream, handle, posixpath.join(work_dir, "checkpoint"))
    raw = read_batches(spark, raw_path, RAW_SCHEMA)
    bad = read_batches(spark, bad_path, QUARANTINE_SCHEMA)
    return raw.select(*PARSED_COLUMNS), bad.select(*QUARANTINE_COLUMNS)
