"""One summary row per customer, upserted as new clean lines arrive.

Each delivery batch is merged into the clean line store; the batch's new
clean lines of known customers are aggregated per customer and merged into
the previous summary with mergeable aggregates (min, max, sums, and the
latest-dated country as a max over (date, country), where an undated line
ranks below every dated one). Distinct sale invoices
stay exact across batches through a table of (customer, invoice) pairs
already counted. Summary versions are written per batch id, so a replayed
batch recomputes its version from the previous one instead of adding twice.

Minima and maxima can't be taken back, so a removal request that names lines
of earlier runs has their customers summarised anew from the store when the
stream has stopped. Pairs that no longer count are then withdrawn.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_cancellation, is_sale
from ..sources.sinks import path_exists
from ..sources.tables import RAW_LINE_SCHEMA
from .clean_merge import AppliedRemovals, CleanLineStore, clean_from_store
from .common import BATCH, file_stream, list_names, read_batches, run_available, write_batch_partition

SUMMARY_COLUMNS = (
    "customer_id",
    "first_purchase",
    "last_purchase",
    "sale_invoices",
    "net_revenue",
    "cancelled_lines",
    "last_country",
)
_STATE = "_last_country_at"
# counted: 1 where a pair begins to count, -1 where it is withdrawn.
PAIRS_SCHEMA = f"customer_id int, invoice_no string, counted int, {BATCH} bigint"
SUMMARY_SCHEMA = (
    "customer_id int, first_purchase timestamp_ntz, last_purchase timestamp_ntz, sale_invoices bigint, "
    "net_revenue decimal(24,2), cancelled_lines bigint, last_country string, "
    f"{_STATE} struct<d: timestamp_ntz, c: string>"
)


def summarise(lines: DataFrame, new_invoices: DataFrame) -> DataFrame:
    """Per-customer aggregates of clean lines; ``new_invoices`` counts sale invoices not seen before."""
    sale = is_sale()
    latest = F.max(F.when(F.col("country").isNotNull(), F.struct(F.col("invoice_date").alias("d"), F.col("country").alias("c"))))
    agg = lines.groupBy("customer_id").agg(
        F.min(F.when(sale, F.col("invoice_date"))).alias("first_purchase"),
        F.max(F.when(sale, F.col("invoice_date"))).alias("last_purchase"),
        F.sum("line_revenue").cast("decimal(24,2)").alias("net_revenue"),
        F.count_if(is_cancellation()).alias("cancelled_lines"),
        latest.alias(_STATE),
    )
    invoices = new_invoices.groupBy("customer_id").agg(F.count(F.lit(1)).alias("sale_invoices"))
    return agg.join(invoices, "customer_id", "left").withColumn(
        "sale_invoices", F.coalesce(F.col("sale_invoices"), F.lit(0)).cast("bigint")
    )


def merge_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` into ``old`` on customer_id."""
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, F.col("o.customer_id") == F.col("n.customer_id"), "full_outer")

    def both(fn, c):
        a, b = F.col(f"o.{c}"), F.col(f"n.{c}")
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(fn(a, b))

    state = both(F.greatest, _STATE)
    return joined.select(
        F.coalesce("o.customer_id", "n.customer_id").alias("customer_id"),
        both(F.least, "first_purchase").alias("first_purchase"),
        both(F.greatest, "last_purchase").alias("last_purchase"),
        (F.coalesce("o.sale_invoices", F.lit(0)) + F.coalesce("n.sale_invoices", F.lit(0))).alias("sale_invoices"),
        both(lambda a, b: a + b, "net_revenue").cast("decimal(24,2)").alias("net_revenue"),
        (F.coalesce("o.cancelled_lines", F.lit(0)) + F.coalesce("n.cancelled_lines", F.lit(0))).alias("cancelled_lines"),
        state.getField("c").alias("last_country"),
        state.alias(_STATE),
    )


def customer_summary_upsert(
    spark: SparkSession,
    deliveries: str,
    removals: DataFrame,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the stream over ``deliveries``, upserting the summary per batch; return the summary."""
    store = CleanLineStore(spark, posixpath.join(work_dir, "store"))
    requests = AppliedRemovals(spark, posixpath.join(work_dir, "applied_removals"), removals, store)
    pairs_path = posixpath.join(work_dir, "sale_invoices")
    summary_root = posixpath.join(work_dir, "summary")

    def version_name(batch_id: int) -> str:
        """Names sort by batch; what requests change after it adds their number."""
        return f"{BATCH}={batch_id:012d}"

    def complete_versions() -> list[str]:
        names = [n for n in list_names(spark, summary_root) if n.startswith(f"{BATCH}=")]
        return sorted(n for n in names if path_exists(spark, posixpath.join(summary_root, n, "_SUCCESS")))

    def summary(before: str | None = None) -> DataFrame:
        earlier = [v for v in complete_versions() if before is None or v < before]
        if not earlier:
            return spark.createDataFrame([], SUMMARY_SCHEMA)
        return spark.read.schema(SUMMARY_SCHEMA).parquet(posixpath.join(summary_root, earlier[-1]))

    def known(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        """(clean lines of known customers, their sale invoices)."""
        clean = clean_from_store(lines, removals).where(F.col("customer_id").isNotNull())
        return clean, clean.where(is_sale()).select("customer_id", "invoice_no").distinct()

    def counted_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("customer_id", "invoice_no").agg(F.sum("counted").cast("int").alias("n")).where("n > 0")

    def handle(batch: DataFrame, batch_id: int) -> None:
        clean, pairs = known(store.merge(batch, batch_id))
        seen = counted_pairs(read_batches(spark, pairs_path, PAIRS_SCHEMA, before=batch_id))
        fresh = pairs.join(seen, ["customer_id", "invoice_no"], "left_anti").withColumn("counted", F.lit(1))
        write_batch_partition(fresh, pairs_path, batch_id)
        counted = read_batches(spark, pairs_path, PAIRS_SCHEMA).where(F.col(BATCH) == batch_id)
        own = version_name(batch_id)
        merged = merge_summaries(summary(before=own), summarise(clean, counted))
        merged.write.mode("overwrite").parquet(posixpath.join(summary_root, own))

    def take_back() -> None:
        """Summarise the customers anew whose earlier lines new requests name."""
        touched = requests.late().where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
        if touched.isEmpty():
            return
        clean, pairs = known(store.lines().join(touched, "customer_id", "left_semi"))
        # Negative numbers stand before every batch, so all later ones see what is withdrawn.
        own = -requests.number
        others = read_batches(spark, pairs_path, PAIRS_SCHEMA).where(F.col(BATCH) != own)
        seen = counted_pairs(others.join(touched, "customer_id", "left_semi"))
        gone = seen.join(pairs, ["customer_id", "invoice_no"], "left_anti")
        write_batch_partition(gone.select("customer_id", "invoice_no", (-F.col("n")).alias("counted")), pairs_path, own)
        version = f"{complete_versions()[-1].split('-')[0]}-{requests.number:06d}"
        kept = summary(before=version).join(touched, "customer_id", "left_anti")
        renewed = summarise(clean, pairs).withColumn("last_country", F.col(_STATE).getField("c"))
        both = kept.unionByName(renewed.select(kept.columns))
        both.write.mode("overwrite").parquet(posixpath.join(summary_root, version))

    stream = file_stream(spark, deliveries, RAW_LINE_SCHEMA, max_files_per_trigger)
    run_available(stream, handle, posixpath.join(work_dir, "checkpoint"))
    take_back()
    requests.done()
    return summary().select(*SUMMARY_COLUMNS)
