"""Streaming jobs: the final tables do not depend on batching or restarts."""

from __future__ import annotations

import os
import tempfile

import pyspark.sql.functions as F
import pytest
from pyspark.sql import Window

from tillroll.operators.cleaning import build_clean_lines
from tillroll.sources.tables import read_line_removals, read_retail_lines
from tillroll.streaming.clean_merge import incremental_clean_merge
from tillroll.streaming.csv_ingest import stream_csv_ingest
from tillroll.streaming.customer_summary import customer_summary_upsert
from tillroll.streaming.daily_revenue import daily_sales, streaming_daily_revenue

from .compare import assert_same_rows
from .conftest import data_dir


def _rows(df):
    return df.columns, df.collect()


def _split_deliveries(raw, folder: str, parts: int) -> list[str]:
    """Write the lines as ``parts`` delivery files, in loaded_at order (one folder per file)."""
    # Small test input: one ordered window over it is fine.
    ranked = raw.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_at", "source_file")))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"delivery_{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths: list[str], target: str, prefix: str = "") -> None:
    """Make delivery files visible to the stream by linking them into ``target``."""
    os.makedirs(target, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(target, f"{prefix}{os.path.basename(p)}-{name}"))


@pytest.fixture(scope="module")
def odd_inputs(spark):
    folder = data_dir("odd")
    raw = read_retail_lines(spark, folder)
    work = tempfile.mkdtemp(prefix="deliveries-")
    return folder, raw, _split_deliveries(raw, work, 4)


def test_incremental_merge_equals_batch_build_across_restarts(spark, odd_inputs):
    folder, raw, parts = odd_inputs
    removals = read_line_removals(spark, folder)
    incoming = tempfile.mkdtemp(prefix="incoming-")
    work = tempfile.mkdtemp(prefix="merge-")
    _stage(parts[:2], incoming)
    incremental_clean_merge(spark, incoming, removals, work, max_files_per_trigger=1)
    _stage(parts[2:], incoming)
    merged = incremental_clean_merge(spark, incoming, removals, work, max_files_per_trigger=1)
    expected = build_clean_lines(raw, removals)
    assert_same_rows(*_rows(merged), *_rows(expected), "incremental merge")


def test_streaming_daily_revenue_matches_batch(spark, odd_inputs):
    folder, raw, parts = odd_inputs
    removals = read_line_removals(spark, folder)
    incoming = tempfile.mkdtemp(prefix="incoming-")
    work = tempfile.mkdtemp(prefix="daily-")
    _stage(parts[:3], incoming)
    streaming_daily_revenue(spark, incoming, removals, work, max_files_per_trigger=2)
    _stage(parts[3:], incoming)
    daily = streaming_daily_revenue(spark, incoming, removals, work, max_files_per_trigger=2)
    expected = daily_sales(build_clean_lines(raw, removals))
    assert_same_rows(*_rows(daily), *_rows(expected), "streaming daily revenue")


def test_customer_summary_is_independent_of_batching(spark, odd_inputs):
    folder, raw, parts = odd_inputs
    removals = read_line_removals(spark, folder)
    one = customer_summary_upsert(spark, _staged(parts), removals, tempfile.mkdtemp(prefix="cs1-"))
    many = customer_summary_upsert(spark, _staged(parts), removals, tempfile.mkdtemp(prefix="cs2-"), 1)
    assert_same_rows(*_rows(one), *_rows(many), "customer summary")


@pytest.mark.parametrize("more", [False, True], ids=["no delivery", "with a delivery"])
def test_late_removal_requests_reach_earlier_lines(spark, odd_inputs, more):
    """A restart with new requests equals the batch result, with or without new lines."""
    folder, raw, parts = odd_inputs
    removals = read_line_removals(spark, folder)
    early = removals.where("request_id % 3 = 0")
    # Made-up requests that take whole invoices of known customers.
    whole = raw.where("customer_id is not null and pmod(hash(invoice_no), 5) = 0").select("invoice_no", "stock_code").distinct()
    whole = whole.select(F.lit(-1).cast("long").alias("request_id"), "*", F.lit("").alias("reason"), F.current_timestamp().alias("requested_at"))
    late = removals.union(whole).cache()
    clean = build_clean_lines(raw, late)
    jobs = {
        incremental_clean_merge: clean,
        streaming_daily_revenue: daily_sales(clean),
        customer_summary_upsert: customer_summary_upsert(spark, _staged(parts), late, tempfile.mkdtemp(prefix="once-")),
    }
    for job, expected in jobs.items():
        incoming, work = _staged(parts[:3] if more else parts), tempfile.mkdtemp(prefix="late-")
        job(spark, incoming, early, work)
        if more:
            _stage(parts[3:], incoming)
        got = job(spark, incoming, late, work)
        assert_same_rows(*_rows(got), *_rows(expected), job.__name__)
        again = job(spark, incoming, late, work)
        assert_same_rows(*_rows(again), *_rows(expected), f"{job.__name__} again")


def _staged(parts):
    target = tempfile.mkdtemp(prefix="incoming-")
    _stage(parts, target)
    return target
