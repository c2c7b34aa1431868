"""What deliveries and removal requests did to the lines over time.

Both reports read the delivered lines, not the clean table, because they need
to know when each line came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import LINE_COLUMNS, is_sale, line_revenue, pct, standard_code, transaction_type
from .cleaning import REMOVAL_KEY, copies_together, standardise_lines


def _month(ts: str) -> F.Column:
    return F.trunc(ts, "month")


def delivery_audit(raw: DataFrame) -> DataFrame:
    """Per delivery file: new, redelivered and repeated lines, and how many new ones came late.

    A line belongs to the file that brought it first. Copies in that file are
    repeats, copies in other files were delivered again.
    """
    lines = copies_together(standardise_lines(raw, "source_file", "loaded_at"))
    per_file = lines.groupBy(*LINE_COLUMNS, "source_file").agg(F.count("*").alias("copies"), F.min("loaded_at").alias("loaded_at"))
    first = F.first("source_file").over(Window.partitionBy(*LINE_COLUMNS).orderBy("loaded_at", "source_file"))
    told = per_file.withColumn("is_first", F.col("source_file") == first)
    new = F.count_if("is_first")
    redelivered = F.coalesce(F.sum(F.when(~F.col("is_first"), F.col("copies"))), F.lit(0))
    late = F.col("is_first") & (_month("invoice_date") < _month("loaded_at"))
    return told.groupBy("source_file").agg(
        F.sum("copies").alias("delivered_lines"), new.alias("new_lines"), redelivered.alias("redelivered_lines"),
        (F.sum("copies") - new - redelivered).alias("repeated_lines"), F.count_if(late).alias("late_lines"),
    )


def month_close_restatement(raw: DataFrame, removals: DataFrame) -> DataFrame:
    """Each month's sale revenue as known at its close and as known now.

    One pass over the lines gives both: a line counts at close if its first copy
    came before the next month began and no request had named it by then.
    """
    known = copies_together(standardise_lines(raw, "loaded_at")).groupBy(*LINE_COLUMNS).agg(F.min("loaded_at").alias("known_from"))
    requests = removals.select("invoice_no", standard_code("stock_code").alias("stock_code"), "requested_at")
    gone = requests.groupBy(*REMOVAL_KEY).agg(F.min("requested_at").alias("gone_from"))
    close = F.add_months(_month("invoice_date"), 1).cast("timestamp")
    lines = known.join(gone, list(REMOVAL_KEY), "left").withColumn("transaction_type", transaction_type())
    lines = lines.where(is_sale() & F.col("invoice_date").isNotNull()).select(
        F.year("invoice_date").alias("invoice_year"), F.month("invoice_date").alias("invoice_month"), line_revenue().alias("revenue"),
        ((F.col("known_from") < close) & ~F.coalesce(F.col("gone_from") < close, F.lit(False))).alias("at_close"),
        F.col("gone_from").isNull().alias("final"),
    )

    def total(version: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col(version), F.col("revenue"))), F.lit(0)).cast("decimal(24,2)")

    months = lines.where("at_close or final").groupBy("invoice_year", "invoice_month")
    sums = months.agg(total("at_close").alias("revenue_at_close"), total("final").alias("revenue_final"))
    moved = (F.col("revenue_final") - F.col("revenue_at_close")).cast("decimal(24,2)")
    return sums.select("*", moved.alias("restated_revenue"), pct(moved, F.col("revenue_at_close")).alias("restated_pct"))
