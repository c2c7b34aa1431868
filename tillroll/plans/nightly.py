"""The whole nightly run: load exports, rebuild and check the clean table, refresh reports.

Steps, each written as a complete new version of its table under the run's
folder (readers never see a partial table):

1. parse the CSV exports; good lines become raw lines, bad lines go to quarantine;
2. build the clean line table from the delivered lines plus the exported ones,
   and publish it; later steps read the published files, not the lineage;
3. run the post-cleaning assertions;
4. refresh every report table from the published clean table.

The result lists each table written with its row count.
"""

from __future__ import annotations

import posixpath
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (
    approx,
    baskets,
    cancellations,
    churn,
    clv,
    cohorts,
    customers,
    demand,
    geography,
    products,
    quality,
    rfm,
    sales,
    settlement,
    timeseries,
    validation,
)
from ..operators.cleaning import build_clean_lines
from ..sources.sinks import latest_version_path, new_work_dir, publish_table, read_published
from ..sources.tables import read_line_removals, read_retail_lines
from .context import export_lines

# Report tables refreshed from the clean line table, by name.
REPORTS: tuple[tuple[str, Callable[[DataFrame], DataFrame]], ...] = (
    ("codes_with_many_descriptions", quality.codes_with_many_descriptions),
    ("inconsistent_descriptions", quality.inconsistent_descriptions),
    ("customers_with_many_countries", quality.customers_with_many_countries),
    ("description_frequency", quality.description_frequency),
    ("misclassified_sale_lines", validation.misclassified_sale_lines),
    ("sales_kpis", sales.sales_kpis),
    ("daily_revenue", sales.daily_revenue),
    ("weekly_revenue", sales.weekly_revenue),
    ("monthly_revenue", sales.monthly_revenue),
    ("top_months", sales.top_months),
    ("best_day", sales.best_day),
    ("peak_month_per_year", sales.peak_month_per_year),
    ("weekday_activity", sales.weekday_activity),
    ("hourly_activity", sales.hourly_activity),
    ("monthly_growth", sales.monthly_growth),
    ("yearly_growth", sales.yearly_growth),
    ("top_percentile_invoices", sales.top_percentile_invoices),
    ("best_invoice_per_customer", sales.best_invoice_per_customer),
    ("monthly_invoice_metrics", sales.monthly_invoice_metrics),
    ("invoice_value_distribution", sales.invoice_value_distribution),
    ("invoice_quantity_distribution", sales.invoice_quantity_distribution),
    ("cancelled_invoice_share", sales.cancelled_invoice_share),
    ("product_sales", products.product_sales),
    ("highest_price_products", products.highest_price_products),
    ("product_contribution", products.product_contribution),
    ("above_average_products", products.above_average_products),
    ("single_customer_products", products.single_customer_products),
    ("repeat_products", products.repeat_products),
    ("quarterly_product_growth", products.quarterly_product_growth),
    ("declining_products", products.declining_products),
    ("product_cancellation_volume", products.product_cancellation_volume),
    ("product_cancellation_rates", products.product_cancellation_rates),
    ("country_overview", geography.country_overview),
    ("country_monthly_growth", geography.country_monthly_growth),
    ("many_customers_low_revenue", geography.many_customers_low_revenue),
    ("repeat_rate", customers.repeat_rate),
    ("new_vs_returning", customers.new_vs_returning),
    ("top_avg_invoice", customers.top_avg_invoice),
    ("top_lifetime_revenue", customers.top_lifetime_revenue),
    ("customers_to_half_revenue", customers.customers_to_half_revenue),
    ("top_customers_pct", customers.top_customers_pct),
    ("revenue_concentration", customers.revenue_concentration),
    ("customer_lifetime", customers.customer_lifetime),
    ("purchase_frequency", customers.purchase_frequency),
    ("purchase_gaps", customers.purchase_gaps),
    ("longest_weekly_streak", customers.longest_weekly_streak),
    ("product_variety", customers.product_variety),
    ("clv_by_customer", clv.clv_by_customer),
    ("clv_quintiles", clv.clv_quintiles),
    ("high_clv_revenue_share", clv.high_clv_revenue_share),
    ("clv_by_country", clv.clv_by_country),
    ("rfm_recency", rfm.rfm_recency),
    ("rfm_frequency", rfm.rfm_frequency),
    ("rfm_monetary", rfm.rfm_monetary),
    ("rfm_segments", rfm.rfm_segments),
    ("rfm_segment_revenue", rfm.rfm_segment_revenue),
    ("cohort_sizes", cohorts.cohort_sizes),
    ("cohort_retention", cohorts.cohort_retention),
    ("early_retention", cohorts.early_retention),
    ("cohort_revenue", cohorts.cohort_revenue),
    ("cohort_cumulative_revenue", cohorts.cohort_cumulative_revenue),
    ("inactive_customers", churn.inactive_customers),
    ("churn_rate", churn.churn_rate),
    ("high_value_at_risk", churn.high_value_at_risk),
    ("churned_revenue", churn.churned_revenue),
    ("churn_risk_by_rfm", churn.churn_risk_by_rfm),
    ("cumulative_revenue", timeseries.cumulative_revenue),
    ("rolling_revenue", timeseries.rolling_revenue),
    ("daily_change", timeseries.daily_change),
    ("monthly_change", timeseries.monthly_change),
    ("new_vs_returning_revenue", timeseries.new_vs_returning_revenue),
    ("product_concentration", timeseries.product_concentration),
    ("monthly_demand_stats", demand.monthly_demand_stats),
    ("steady_and_volatile_demand", demand.steady_and_volatile_demand),
    ("demand_trend", demand.demand_trend),
    ("seasonal_demand", demand.seasonal_demand),
    ("demand_spikes", demand.demand_spikes),
    ("abc_classes", demand.abc_classes),
    ("monitoring_priority", demand.monitoring_priority),
    ("product_lifecycle", demand.product_lifecycle),
    ("pair_counts", baskets.pair_counts),
    ("pair_rules", baskets.pair_rules),
    ("pairs_by_country", baskets.pairs_by_country),
    ("frequent_itemsets", baskets.frequent_itemsets),
    ("cancellation_share", cancellations.cancellation_share),
    ("cancellation_by_product", cancellations.cancellation_by_product),
    ("cancellation_by_customer", cancellations.cancellation_by_customer),
    ("cancellation_by_country", cancellations.cancellation_by_country),
    ("cancellation_by_month", cancellations.cancellation_by_month),
    ("match_cancellations_to_sales", settlement.match_cancellations_to_sales),
    ("collated_product_sales", products.collated_product_sales),
    ("low_and_falling_products", products.low_and_falling_products),
    ("weekly_streak_across_years", customers.weekly_streak_across_years),
    ("basket_size_distribution", baskets.basket_size_distribution),
    ("product_recommendations", baskets.product_recommendations),
    ("demand_forecast", demand.demand_forecast),
    ("revenue_change_drivers", sales.revenue_change_drivers),
    ("sales_cube", sales.sales_cube),
    ("approx_monthly_customers", approx.approx_monthly_customers),
    ("approx_top_products", approx.approx_top_products),
)


def exports_as_raw_lines(exports: DataFrame) -> DataFrame:
    """Parsed export lines in the delivered-line schema (the export file is the source file)."""
    return exports.select(
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "invoice_date",
        "unit_price",
        "customer_id",
        "country",
        F.col("file_name").alias("source_file"),
        F.current_timestamp().alias("loaded_at"),
    )


def nightly_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, concurrent_reports: int = 8
) -> DataFrame:
    """Run the whole refresh over the tables in ``data_dir``; list the tables written.

    Report tables are independent of each other, so up to ``concurrent_reports``
    of them are written at the same time (Spark runs jobs submitted from
    several threads side by side).

    If the checks show that cleaning went wrong, the run stops with a ValueError after
    they are stored, and the reports keep their previous versions.
    """
    out = out_dir or new_work_dir(spark, "nightly_refresh")
    written: list[tuple[str, str]] = []
    lock = threading.Lock()

    def publish(name: str, df: DataFrame) -> DataFrame:
        base = posixpath.join(out, name)
        publish_table(df, base)
        with lock:
            written.append((name, latest_version_path(spark, base)))
        return read_published(spark, base)

    parsed, bad = export_lines(spark, data_dir)
    exports = publish("export_lines", parsed)
    publish("export_quarantine", bad)

    raw = read_retail_lines(spark, data_dir).unionByName(exports_as_raw_lines(exports))
    clean = publish("clean_lines", build_clean_lines(raw, read_line_removals(spark, data_dir)))
    validation.require_sound(publish("validation", validation.validate_clean_lines(clean)))
    with ThreadPoolExecutor(max_workers=concurrent_reports) as pool:
        jobs = [pool.submit(publish, posixpath.join("reports", name), report(clean)) for name, report in REPORTS]
        for job in jobs:
            job.result()

    counts = [(name, spark.read.parquet(path).count(), path) for name, path in written]
    return spark.createDataFrame(counts, "table string, rows bigint, path string")
