"""Keep the clean line table current as delivery files arrive.

Each micro-batch is standardised and de-repeated, then anti-joined (NULL-safe,
on the eight standardised columns) against the lines merged by earlier
batches, and only the new lines are appended to a line store. The store is
partitioned by batch and invoice month: the anti join reads only the months
the batch touches (a set bounded by the calendar), so late lines cost a read
of their own months, not of the whole history. Removal requests are applied
when the clean table is published, so a request removes matching lines
whether they arrived before or after it. Publishing rewrites the months with
new lines or newly requested removals; the files of all other months stay.

Restarts: the stream checkpoint records committed batches, and a replayed
batch overwrites its own store partitions, so no delivery is lost or merged
twice.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import months_index
from ..functions.columns import LINE_COLUMNS
from ..operators.cleaning import (
    CLEAN_COLUMNS,
    REMOVAL_KEY,
    add_line_fields,
    apply_removals,
    removal_keys,
    standardise_lines,
)
from ..sources.published import PublishedTable
from ..sources.tables import RAW_LINE_SCHEMA
from .common import BATCH, file_stream, read_batches, run_available, write_batch_partition

MONTH = "line_month"

STORE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField(MONTH, T.IntegerType()),
        T.StructField(BATCH, T.LongType()),
    ]
)


def _month_key() -> F.Column:
    """Invoice month as a partition value; undated lines share the value -1."""
    return F.coalesce(months_index("invoice_date"), F.lit(-1)).cast("int")


class CleanLineStore:
    """Append-only store of distinct standardised lines, one partition per batch and month."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def lines(self, before: int | None = None) -> DataFrame:
        return read_batches(self.spark, self.path, STORE_SCHEMA, before)

    def merge(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Append the batch's lines not merged before; return them."""
        incoming = standardise_lines(batch).dropDuplicates(list(LINE_COLUMNS)).withColumn(MONTH, _month_key())
        # The months of one batch are bounded by the calendar span: a small list.
        months = [r[0] for r in incoming.select(MONTH).distinct().collect()]
        earlier = self.lines(before=batch_id).where(F.col(MONTH).isin(months))
        keys = list(LINE_COLUMNS) + [MONTH]
        n, o = incoming.alias("n"), earlier.alias("o")
        cond = [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in keys]
        new = n.join(o, cond, "left_anti").select(*[F.col(f"n.{c}").alias(c) for c in keys])
        write_batch_partition(new, self.path, batch_id, (MONTH,))
        return self.lines().where(F.col(BATCH) == batch_id)

    def next_batch(self) -> int:
        """One more than the last batch that has lines here."""
        last = self.lines().agg(F.max(BATCH)).first()[0]
        return 0 if last is None else last + 1


class AppliedRemovals:
    """Removal requests that summaries already take into account.

    Batches apply all requests known at the time to their own lines. A request
    that comes later concerns lines merged before it; :meth:`late` finds them.
    """

    def __init__(self, spark: SparkSession, path: str, removals: DataFrame, store: CleanLineStore):
        self.path, self.store = path, store
        applied = read_batches(spark, path, KEYS_SCHEMA)
        self.number = (applied.agg(F.max(BATCH)).first()[0] or 0) + 1
        self.new = removal_keys(removals).join(applied, list(REMOVAL_KEY), "left_anti")
        self._before = store.next_batch()

    def late(self) -> DataFrame:
        """Lines merged by earlier runs that a new request names."""
        return self.store.lines(before=self._before).join(self.new, list(REMOVAL_KEY), "left_semi")

    def done(self) -> None:
        """Remember the new requests, once all that they concern is refreshed."""
        write_batch_partition(self.new, self.path, self.number)


KEYS_SCHEMA = f"invoice_no string, stock_code string, {BATCH} bigint"


def clean_from_store(lines: DataFrame, removals: DataFrame) -> DataFrame:
    """Clean table from stored lines: removals applied, fields added."""
    return add_line_fields(apply_removals(lines.select(*LINE_COLUMNS), removals)).select(*CLEAN_COLUMNS)


def incremental_clean_merge(
    spark: SparkSession,
    deliveries: str,
    removals: DataFrame,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge every delivery file under ``deliveries`` into the store; publish and return the clean table.

    ``work_dir`` holds the stream checkpoint, the line store and the published
    table; running again with the same ``work_dir`` resumes where it stopped.
    """
    store = CleanLineStore(spark, posixpath.join(work_dir, "store"))
    requests = AppliedRemovals(spark, posixpath.join(work_dir, "applied_removals"), removals, store)
    table = PublishedTable(spark, posixpath.join(work_dir, "clean"), months_index("invoice_date"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, batch_id)

    stream = file_stream(spark, deliveries, RAW_LINE_SCHEMA, max_files_per_trigger)
    run_available(stream, handle, posixpath.join(work_dir, "checkpoint"))
    version, merged = table.current(), {"batches": store.next_batch()}
    if version is None:
        table.replace(clean_from_store(store.lines(), removals), lambda _: merged)
    else:
        new = store.lines().where(F.col(BATCH) >= version.facts["batches"]).select(MONTH)
        # Months are bounded by the calendar span: a small list.
        months = [r[0] for r in new.union(requests.late().select(MONTH)).distinct().collect()]
        lines = store.lines().where(F.col(MONTH).isin(months))
        if months:
            parts = ["none" if m < 0 else str(m) for m in months]
            table.update(version, parts, clean_from_store(lines, removals), merged)
    requests.done()
    return table.read()
