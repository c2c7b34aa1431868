"""Data-quality audit of the delivered lines and of the clean table.

Raw-line audits take the delivered table as is (repeats included); the
others take the clean table. Multi-issue summaries are one aggregation pass
followed by ``stack``, never one scan per issue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (
    LINE_COLUMNS,
    blank_to_null,
    has_cancel_prefix,
    parse_customer_id,
    pct,
    standard_code,
)
from .ranking import global_running


def _count_all() -> Column:
    return F.count(F.lit(1))


def dataset_profile(raw: DataFrame) -> DataFrame:
    """Rows, distinct invoices, products, customers, countries and the date range."""
    return raw.agg(
        _count_all().alias("total_rows"),
        F.count_distinct("invoice_no").alias("unique_invoices"),
        F.count_distinct(standard_code("stock_code")).alias("unique_products"),
        F.count_distinct(parse_customer_id("customer_id")).alias("unique_customers"),
        F.count_distinct(blank_to_null("country")).alias("unique_countries"),
        F.min("invoice_date").alias("first_transaction"),
        F.max("invoice_date").alias("last_transaction"),
    )


def approx_dataset_profile(raw: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Dataset profile with HyperLogLog++ distinct counts (relative error ``rsd``)."""

    def approx(c: Column) -> Column:
        return F.approx_count_distinct(c, rsd).cast("bigint")

    return raw.agg(
        _count_all().alias("total_rows"),
        approx(F.col("invoice_no")).alias("unique_invoices"),
        approx(standard_code("stock_code")).alias("unique_products"),
        approx(parse_customer_id("customer_id")).alias("unique_customers"),
        approx(blank_to_null("country")).alias("unique_countries"),
        F.min("invoice_date").alias("first_transaction"),
        F.max("invoice_date").alias("last_transaction"),
    )


def exact_duplicate_groups(raw: DataFrame) -> DataFrame:
    """Groups of two or more raw rows equal in the eight columns as stored."""
    return (
        raw.groupBy(*LINE_COLUMNS)
        .agg(_count_all().alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
    )


def duplicate_summary(raw: DataFrame) -> DataFrame:
    """Rows inside repeat groups and the surplus rows a de-duplication removes."""
    groups = exact_duplicate_groups(raw)
    return groups.agg(
        F.coalesce(F.sum("duplicate_count"), F.lit(0)).cast("bigint").alias("rows_in_duplicate_groups"),
        F.coalesce(F.sum(F.col("duplicate_count") - 1), F.lit(0)).cast("bigint").alias("excess_duplicate_rows"),
    )


def duplicate_business_keys(raw: DataFrame) -> DataFrame:
    """(invoice_no, standardised stock_code) keys found on more than one raw row."""
    return (
        raw.select("invoice_no", standard_code("stock_code").alias("stock_code"))
        .where(F.col("stock_code").isNotNull())
        .groupBy("invoice_no", "stock_code")
        .agg(_count_all().alias("line_count"))
        .where(F.col("line_count") > 1)
    )


def quantity_price_anomalies(raw: DataFrame) -> DataFrame:
    """One pass over the raw lines counting suspicious quantities, prices and prefixes."""
    q, p = F.col("quantity"), F.col("unit_price")
    prefix = has_cancel_prefix()
    agg = raw.agg(
        F.count_if(q < 0).alias("negative_quantity_rows"),
        F.coalesce(F.sum(F.when(q < 0, -q.cast("bigint"))), F.lit(0)).cast("bigint").alias("total_negative_units"),
        F.count_if(q == 0).alias("zero_quantity_rows"),
        F.count_if(p < 0).alias("negative_price_rows"),
        F.min(F.when(p < 0, p)).alias("minimum_negative_price"),
        F.count_if(p == 0).alias("zero_price_rows"),
        F.min(p).alias("min_price"),
        F.avg(p).cast("double").alias("avg_price"),
        F.max(p).alias("max_price"),
        F.count_if(prefix).alias("cancelled_lines"),
        _count_all().alias("_rows"),
        F.count_if((q < 0) & prefix).alias("negative_cancelled_rows"),
        F.count_if((q < 0) & ~prefix).alias("negative_not_cancelled_rows"),
    )
    return agg.select(
        "negative_quantity_rows",
        "total_negative_units",
        "zero_quantity_rows",
        "negative_price_rows",
        "minimum_negative_price",
        "zero_price_rows",
        "min_price",
        "avg_price",
        "max_price",
        "cancelled_lines",
        pct(F.col("cancelled_lines"), F.col("_rows")).alias("cancellation_percentage"),
        "negative_cancelled_rows",
        "negative_not_cancelled_rows",
    )


def cancellation_consistency(raw: DataFrame) -> DataFrame:
    """Cancellation prefix against the sign of quantity, one row per label in use."""
    q = F.col("quantity")
    prefix = has_cancel_prefix()
    label = (
        F.when(prefix & (q < 0), "Cancellation + Negative Quantity")
        .when(prefix & (q >= 0), "Cancellation + Non-negative Quantity")
        .when(~prefix & (q < 0), "Non-cancellation + Negative Quantity")
        .otherwise("Normal")
    )
    return raw.groupBy(label.alias("transaction_type")).agg(_count_all().alias("row_count"))


def country_line_counts(raw: DataFrame) -> DataFrame:
    """Raw lines per trimmed country; blank and NULL form one NULL group."""
    return raw.groupBy(blank_to_null("country").alias("country")).agg(_count_all().alias("row_count"))


def description_length_stats(raw: DataFrame) -> DataFrame:
    """Character-length statistics of non-NULL raw descriptions."""
    n = F.char_length("description")
    return raw.where(F.col("description").isNotNull()).agg(
        F.min(n).alias("min_length"),
        F.max(n).alias("max_length"),
        F.avg(n).cast("double").alias("avg_length"),
    )


def top_revenue_lines(raw: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` raw lines with the largest quantity * unit_price (a top-k, one pass)."""
    rev = (F.col("quantity") * F.col("unit_price")).alias("line_revenue")
    return (
        raw.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
        .select("invoice_no", "stock_code", "description", "quantity", "unit_price", rev)
        .orderBy(
            F.col("line_revenue").desc(),
            F.col("invoice_no").asc_nulls_first(),
            F.col("stock_code").asc_nulls_first(),
            F.col("description").asc_nulls_first(),
        )
        .limit(n)
    )


QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(values: DataFrame, value: str, probs: tuple[float, ...] = QUARTILES) -> DataFrame:
    """Exact discrete quantiles: the value at position ceil(p * N) in ascending order.

    Values are first collapsed to (value, count); a distributed running count
    over the distinct values then finds each position. One row, one column
    per probability (``q0``, ``q1``...), NULL when there are no values.
    """
    counts = values.groupBy(value).agg(_count_all().alias("_c"))
    running = global_running(
        counts, [F.col(value).asc()], sums={"_cum": F.col("_c")}, count_name="_distinct_rn"
    )
    picks = []
    for i, p in enumerate(probs):
        target = F.ceil(F.lit(p) * F.col("_cum_total"))
        picks.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(f"q{i}"))
    return running.agg(*picks)


def _measures(raw: DataFrame) -> list[tuple[str, DataFrame]]:
    return [
        ("quantity", raw.where(F.col("quantity") > 0).select(F.col("quantity").alias("v"))),
        ("unit_price", raw.where(F.col("unit_price") > 0).select(F.col("unit_price").alias("v"))),
    ]


def quantity_price_quartiles(raw: DataFrame) -> DataFrame:
    """Exact quartiles of positive quantities and of positive unit prices."""
    parts = []
    for name, vals in _measures(raw):
        q = exact_quantiles(vals, "v")
        parts.append(
            q.select(
                F.lit(name).alias("measure"),
                F.col("q0").cast("double").alias("q1"),
                F.col("q1").cast("double").alias("median"),
                F.col("q2").cast("double").alias("q3"),
            )
        )
    return parts[0].unionByName(parts[1])


def approx_quantity_price_quartiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles from Spark's mergeable quantile sketch; rank error about N / accuracy."""
    parts = []
    for name, vals in _measures(raw):
        q = vals.agg(F.percentile_approx("v", list(QUARTILES), accuracy).alias("q"))
        parts.append(
            q.select(
                F.lit(name).alias("measure"),
                F.col("q")[0].cast("double").alias("q1"),
                F.col("q")[1].cast("double").alias("median"),
                F.col("q")[2].cast("double").alias("q3"),
            )
        )
    return parts[0].unionByName(parts[1])


def customer_distribution(raw: DataFrame) -> DataFrame:
    """Per parsed customer id: distinct invoices, raw lines and revenue."""
    return (
        raw.select(
            parse_customer_id("customer_id").alias("customer_id"),
            "invoice_no",
            (F.col("quantity") * F.col("unit_price")).alias("_rev"),
        )
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("invoice_no").alias("invoice_count"),
            _count_all().alias("line_count"),
            F.sum("_rev").alias("revenue"),
        )
    )


def codes_without_description(raw: DataFrame) -> DataFrame:
    """Standardised codes of raw lines whose description is blank or NULL."""
    return (
        raw.where(blank_to_null("description").isNull())
        .groupBy(standard_code("stock_code").alias("stock_code"))
        .agg(_count_all().alias("occurrences"))
    )


def nonpositive_quantity_lines(raw: DataFrame) -> DataFrame:
    """Raw rows with quantity <= 0, all columns, labelled negative or zero."""
    return raw.where(F.col("quantity") <= 0).withColumn(
        "quantity_sign", F.when(F.col("quantity") < 0, "negative").otherwise("zero")
    )


def _stack(pairs: list[tuple[str, str]], label: str, value: str) -> str:
    body = ", ".join(f"'{name}', `{col}`" for name, col in pairs)
    return f"stack({len(pairs)}, {body}) as (`{label}`, `{value}`)"


def quality_audit_scorecard(raw: DataFrame) -> DataFrame:
    """Rows and share affected by each known issue, in one scan."""
    q, p = F.col("quantity"), F.col("unit_price")
    issues = [
        ("Missing customer_id", blank_to_null("customer_id").isNull()),
        ("Missing Description", blank_to_null("description").isNull()),
        ("Negative Quantity", q < 0),
        ("Zero Quantity", q == 0),
        ("Zero UnitPrice", p == 0),
        ("Negative UnitPrice", p < 0),
        ("Cancellation Invoice", has_cancel_prefix()),
    ]
    counts = raw.agg(
        _count_all().alias("_total"),
        *[F.count_if(cond).alias(f"_i{i}") for i, (_, cond) in enumerate(issues)],
    )
    stacked = counts.selectExpr(
        "_total", _stack([(name, f"_i{i}") for i, (name, _) in enumerate(issues)], "issue", "affected_rows")
    )
    return stacked.select(
        "issue",
        F.col("affected_rows").cast("bigint").alias("affected_rows"),
        pct(F.col("affected_rows"), F.col("_total")).alias("affected_pct"),
    )


def missing_value_audit(raw: DataFrame) -> DataFrame:
    """NULL-or-blank counts per raw column, in one scan."""
    string_cols = {"invoice_no", "stock_code", "description", "customer_id", "country"}
    conds = []
    for c in LINE_COLUMNS:
        cond = blank_to_null(c).isNull() if c in string_cols else F.col(c).isNull()
        conds.append((c, cond))
    counts = raw.agg(
        _count_all().alias("_total"),
        *[F.count_if(cond).alias(f"_m{i}") for i, (_, cond) in enumerate(conds)],
    )
    stacked = counts.selectExpr(
        "_total", _stack([(c, f"_m{i}") for i, (c, _) in enumerate(conds)], "column_name", "null_values")
    )
    return stacked.select(
        "column_name",
        F.col("null_values").cast("bigint").alias("null_values"),
        pct(F.col("null_values"), F.col("_total")).alias("null_percentage"),
    )


def codes_with_many_descriptions(clean: DataFrame) -> DataFrame:
    """Codes whose clean lines carry two or more distinct descriptions."""
    return (
        clean.where(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(F.count_distinct("description").alias("description_count"))
        .where(F.col("description_count") >= 2)
    )


def inconsistent_descriptions(clean: DataFrame) -> DataFrame:
    """Every description variant, with its line count, of codes with several variants."""
    variants = (
        clean.where(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(_count_all().alias("occurrences"))
    )
    # Already one row per (code, description): the per-code window is small.
    per_code = Window.partitionBy("stock_code")
    return (
        variants.withColumn("_variants", F.count(F.lit(1)).over(per_code))
        .where(F.col("_variants") >= 2)
        .drop("_variants")
    )


def customers_with_many_countries(clean: DataFrame) -> DataFrame:
    """Customers whose clean lines carry two or more distinct countries."""
    return (
        clean.where(F.col("customer_id").isNotNull() & F.col("country").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("country").alias("country_count"))
        .where(F.col("country_count") >= 2)
    )


def description_frequency(clean: DataFrame) -> DataFrame:
    """Lines per distinct non-NULL clean description."""
    return (
        clean.where(F.col("description").isNotNull())
        .groupBy("description")
        .agg(_count_all().alias("occurrences"))
    )
