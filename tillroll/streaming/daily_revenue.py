"""Daily sales revenue kept current from the delivery stream, late lines included.

Every micro-batch first merges its lines into the clean line store (see
:mod:`tillroll.streaming.clean_merge`). The months of its new lines are then
recomputed from the store and overwrite their partitions of the daily table. A
line arriving weeks after its invoice date therefore updates its own date, and a
replayed batch rewrites the same partitions, so nothing is counted twice. When
the stream has stopped, the months of earlier lines that new removal requests
name are refreshed too, whether or not anything was delivered.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import months_index
from ..functions.columns import is_sale
from ..sources.sinks import path_exists
from ..sources.tables import RAW_LINE_SCHEMA
from .clean_merge import MONTH, AppliedRemovals, CleanLineStore, clean_from_store
from .common import file_stream, run_available

DAILY_COLUMNS = ("revenue_date", "daily_rev", "sale_lines", "invoices")
DAILY_SCHEMA = "revenue_date date, daily_rev decimal(24,2), sale_lines bigint, invoices bigint"


def daily_sales(clean: DataFrame) -> DataFrame:
    """Per date of Sale lines: revenue, line count and distinct invoices."""
    return (
        clean.where(is_sale() & F.col("invoice_date").isNotNull())
        .groupBy(F.to_date("invoice_date").alias("revenue_date"))
        .agg(
            F.sum("line_revenue").cast("decimal(24,2)").alias("daily_rev"),
            F.count(F.lit(1)).alias("sale_lines"),
            F.count_distinct("invoice_no").alias("invoices"),
        )
    )


def streaming_daily_revenue(
    spark: SparkSession,
    deliveries: str,
    removals: DataFrame,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the stream over ``deliveries`` and return the daily table."""
    store = CleanLineStore(spark, posixpath.join(work_dir, "store"))
    requests = AppliedRemovals(spark, posixpath.join(work_dir, "applied_removals"), removals, store)
    daily_path = posixpath.join(work_dir, "daily")

    def refresh(lines: DataFrame) -> None:
        """Recompute the months of these lines, a list bounded by the calendar span."""
        changed = [r[0] for r in lines.select(MONTH).distinct().collect()]
        if not changed:
            return
        lines = store.lines().where(F.col(MONTH).isin(sorted(changed)))
        refreshed = daily_sales(clean_from_store(lines, removals)).withColumn(
            MONTH, months_index("revenue_date").cast("int")
        )
        # Months are replaced whole; a changed month left without sales keeps one
        # empty marker row so that its old partition is replaced too.
        months = spark.createDataFrame([(m,) for m in sorted(changed)], f"{MONTH} int")
        placeholder = months.join(refreshed.select(MONTH).distinct(), MONTH, "left_anti")
        (
            refreshed.unionByName(
                placeholder.select(
                    F.lit(None).cast("date").alias("revenue_date"),
                    F.lit(None).cast("decimal(24,2)").alias("daily_rev"),
                    F.lit(None).cast("bigint").alias("sale_lines"),
                    F.lit(None).cast("bigint").alias("invoices"),
                    MONTH,
                )
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(MONTH)
            .parquet(daily_path)
        )

    stream = file_stream(spark, deliveries, RAW_LINE_SCHEMA, max_files_per_trigger)
    run_available(stream, lambda batch, batch_id: refresh(store.merge(batch, batch_id)), posixpath.join(work_dir, "checkpoint"))
    refresh(requests.late())
    requests.done()
    if not path_exists(spark, daily_path):
        return spark.createDataFrame([], DAILY_SCHEMA)
    return spark.read.parquet(daily_path).where(F.col("revenue_date").isNotNull()).select(*DAILY_COLUMNS)
