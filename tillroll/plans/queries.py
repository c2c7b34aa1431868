"""Named report jobs: each reads the delivered tables in ``data_dir`` and returns a DataFrame.

Raw-line audits read ``retail_lines`` directly; every other report reads the
clean line table, built once per session from ``retail_lines`` and
``line_removals`` (see :mod:`tillroll.plans.context`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import (
    deliveries,
    quality,
    sales,
)
from ..sources.sinks import new_work_dir
from ..sources.tables import (
    RETAIL_CSV_TEXT,
    RETAIL_LINES,
    read_line_removals,
    read_retail_lines,
    table_path,
)
from ..streaming import clean_merge, csv_ingest, customer_summary
from ..streaming import daily_revenue as daily_revenue_stream
from . import nightly
from .context import clean_lines, cleaning_report, export_lines, remove_lines


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_retail_lines(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(spark, data_dir)


# Loading and cleaning


def load_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the exports into the raw table and the quarantine; return the raw table."""
    return export_lines(spark, data_dir)[0]


def build_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir)


def clean_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning_report(spark, data_dir).select("raw_rows", "distinct_rows", "clean_rows", "rows_removed")


def apply_line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the lines that requests name from the published lines; report what each removed."""
    return remove_lines(spark, data_dir)


# Quality audit of the delivered lines


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dataset_profile(_raw(spark, data_dir))


def approx_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_dataset_profile(_raw(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.exact_duplicate_groups(_raw(spark, data_dir))


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_summary(_raw(spark, data_dir))


def duplicate_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_business_keys(_raw(spark, data_dir))


def quantity_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quantity_price_anomalies(_raw(spark, data_dir))


def cancellation_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cancellation_consistency(_raw(spark, data_dir))


def country_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.country_line_counts(_raw(spark, data_dir))


def description_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.description_length_stats(_raw(spark, data_dir))


def top_revenue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.top_revenue_lines(_raw(spark, data_dir))


def quantity_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quantity_price_quartiles(_raw(spark, data_dir))


def approx_quantity_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_quantity_price_quartiles(_raw(spark, data_dir))


def customer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customer_distribution(_raw(spark, data_dir))


def codes_without_description(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.codes_without_description(_raw(spark, data_dir))


def nonpositive_quantity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.nonpositive_quantity_lines(_raw(spark, data_dir))


def quality_audit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_audit_scorecard(_raw(spark, data_dir))


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_value_audit(_raw(spark, data_dir))


def codes_with_many_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.codes_with_many_descriptions(_clean(spark, data_dir))


def inconsistent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.inconsistent_descriptions(_clean(spark, data_dir))


def customers_with_many_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customers_with_many_countries(_clean(spark, data_dir))


def description_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.description_frequency(_clean(spark, data_dir))


# Sales overview


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_kpis(_clean(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_revenue(_clean(spark, data_dir))


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.weekly_revenue(_clean(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_revenue(_clean(spark, data_dir))


def top_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_months(_clean(spark, data_dir))


def best_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.best_day(_clean(spark, data_dir))


def peak_month_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.peak_month_per_year(_clean(spark, data_dir))


def weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.weekday_activity(_clean(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.hourly_activity(_clean(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_growth(_clean(spark, data_dir))


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.yearly_growth(_clean(spark, data_dir))


def top_percentile_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_percentile_invoices(_clean(spark, data_dir))


def best_invoice_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.best_invoice_per_customer(_clean(spark, data_dir))


def monthly_invoice_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_invoice_metrics(_clean(spark, data_dir))


def invoice_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.invoice_value_distribution(_clean(spark, data_dir))


def invoice_quantity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.invoice_quantity_distribution(_clean(spark, data_dir))


def cancelled_invoice_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.cancelled_invoice_share(_clean(spark, data_dir))


# Products


# Geography


# Customers


# Lifetime value


# RFM


# Cohorts and churn


def avg_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.avg_daily_revenue(_clean(spark, data_dir))


# Time series


# Demand and lifecycle


# Baskets


# Cancellations


# Approximate reports


# What moves behind the figures: returns, deliveries, baskets, forecasts


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.month_close_restatement(_raw(spark, data_dir), read_line_removals(spark, data_dir))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.delivery_audit(_raw(spark, data_dir))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_change_drivers(_clean(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_cube(_clean(spark, data_dir))


# Streaming jobs: each run processes every delivery available under data_dir in
# a fresh work folder of the shared directory, then returns the table it keeps.


def incremental_clean_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_merge.incremental_clean_merge(
        spark,
        table_path(data_dir, RETAIL_LINES),
        read_line_removals(spark, data_dir),
        new_work_dir(spark, "incremental_clean_merge"),
    )


def streaming_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_revenue_stream.streaming_daily_revenue(
        spark,
        table_path(data_dir, RETAIL_LINES),
        read_line_removals(spark, data_dir),
        new_work_dir(spark, "streaming_daily_revenue"),
    )


def customer_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_summary.customer_summary_upsert(
        spark,
        table_path(data_dir, RETAIL_LINES),
        read_line_removals(spark, data_dir),
        new_work_dir(spark, "customer_summary_upsert"),
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, _ = csv_ingest.stream_csv_ingest(
        spark, table_path(data_dir, RETAIL_CSV_TEXT), new_work_dir(spark, "stream_csv_ingest")
    )
    return raw


# The whole nightly run


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return nightly.nightly_refresh(spark, data_dir)
