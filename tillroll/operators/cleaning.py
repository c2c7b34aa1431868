"""Build the clean line table from delivered invoice lines.

Steps, all lazy DataFrame transformations:

* standardise text: codes trimmed and upper-cased, description and country
  trimmed, blanks to NULL; customer ids parsed to int;
* drop exact repeats over the eight standardised columns, in one shuffle that
  also puts the lines in order of their dates;
* drop lines named in removal requests (anti join on invoice and code);
* add line revenue, calendar fields and the transaction type.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.calendar import sunday_week
from ..functions.columns import (
    LINE_COLUMNS,
    blank_to_null,
    line_revenue,
    parse_customer_id,
    standard_code,
    transaction_type,
)

CLEAN_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "line_revenue",
    "invoice_year",
    "invoice_month",
    "invoice_month_name",
    "invoice_quarter",
    "invoice_week",
    "invoice_day",
    "invoice_day_name",
    "invoice_hour",
    "is_weekend",
    "transaction_type",
)

REMOVAL_KEY = ("invoice_no", "stock_code")


def standardise_lines(raw: DataFrame, *kept: str) -> DataFrame:
    """The eight business columns in their standard form, and the columns to be ``kept`` as they are."""
    return raw.select(
        F.col("invoice_no"),
        standard_code("stock_code").alias("stock_code"),
        blank_to_null("description").alias("description"),
        F.col("quantity"),
        F.col("invoice_date"),
        F.col("unit_price"),
        parse_customer_id("customer_id").alias("customer_id"),
        blank_to_null("country").alias("country"),
        *kept,
    )


def copies_together(lines: DataFrame) -> DataFrame:
    """Deal lines so that all copies of one lie in one task.

    Lines are to be dealt before they are grouped. Few are copies, and one split of a
    Parquet file holds many million lines, which a task would keep in memory or spill.
    """
    return lines.repartition(*REMOVAL_KEY)


def distinct_lines(standardised: DataFrame) -> DataFrame:
    """One row per distinct line over the eight columns (NULL equals NULL).

    Every task gets a range of dates, so that a month lies in few tasks; see
    :func:`copies_together` for why lines are dealt first.
    """
    return standardised.repartitionByRange("invoice_date", *REMOVAL_KEY).dropDuplicates(list(LINE_COLUMNS))


def removal_keys(removals: DataFrame) -> DataFrame:
    """Distinct (invoice_no, standardised stock_code) keys named by removal requests."""
    return (
        removals.select(F.col("invoice_no"), standard_code("stock_code").alias("stock_code"))
        .where(F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull())
        .dropDuplicates()
    )


def apply_removals(lines: DataFrame, removals: DataFrame) -> DataFrame:
    """Drop lines whose (invoice_no, stock_code) a removal request names."""
    return lines.join(removal_keys(removals), list(REMOVAL_KEY), "left_anti")


def add_line_fields(lines: DataFrame) -> DataFrame:
    """Revenue, calendar fields and transaction type, in the clean column order."""
    d = F.col("invoice_date")
    dow = F.dayofweek(d)
    return lines.select(
        *LINE_COLUMNS,
        line_revenue().alias("line_revenue"),
        F.year(d).alias("invoice_year"),
        F.month(d).alias("invoice_month"),
        F.date_format(d, "MMMM").alias("invoice_month_name"),
        F.quarter(d).alias("invoice_quarter"),
        sunday_week(d).alias("invoice_week"),
        F.dayofmonth(d).alias("invoice_day"),
        F.date_format(d, "EEEE").alias("invoice_day_name"),
        F.hour(d).alias("invoice_hour"),
        dow.isin(1, 7).alias("is_weekend"),
        transaction_type().alias("transaction_type"),
    )


def build_clean_lines(raw: DataFrame, removals: DataFrame) -> DataFrame:
    """The clean line table: standardised, de-repeated, removals applied, enriched."""
    return add_line_fields(apply_removals(distinct_lines(standardise_lines(raw)), removals))


def clean_row_counts(raw: DataFrame, removals: DataFrame) -> DataFrame:
    """Rows entering cleaning, distinct standardised rows, and rows left after removals."""
    distinct = distinct_lines(standardise_lines(raw))
    kept = apply_removals(distinct, removals)
    distinct_rows = distinct.agg(F.count(F.lit(1))).scalar()
    clean_rows = kept.agg(F.count(F.lit(1))).scalar()
    return raw.agg(F.count(F.lit(1)).alias("raw_rows")).select(
        "raw_rows",
        distinct_rows.alias("distinct_rows"),
        clean_rows.alias("clean_rows"),
        (F.col("raw_rows") - clean_rows).alias("rows_removed"),
    )


def _lines_with_id_given(raw: DataFrame) -> DataFrame:
    """Standardised lines and whether a customer id was delivered, be it valid or not."""
    return standardise_lines(raw, (F.trim("customer_id") != "").alias("_id_given"))


def _customer_id_counts() -> list:
    return [
        F.count_if("_id_given").alias("non_blank_customer_ids"),
        F.count_if(F.col("_id_given") & F.col("customer_id").isNull()).alias("customer_ids_set_null"),
    ]


def customer_id_report(raw: DataFrame) -> DataFrame:
    """Non-blank raw customer ids that do not parse to an int (they become NULL)."""
    return _lines_with_id_given(raw).agg(*_customer_id_counts())


def build_and_count(raw: DataFrame, removals: DataFrame) -> tuple[DataFrame, Callable[[int], dict[str, int]]]:
    """The clean line table, and its row counts once it is written.

    The counts are taken while the rows pass by, so they cost no scan of their
    own. Give the second result the number of rows that were written: a task
    that ran twice after an executor was lost may have counted twice, and then
    the rows are counted anew.
    """
    delivered, distinct, kept = Observation(), Observation(), Observation()
    # Counted behind the shuffle: lines pass twice before it, first to find the ranges of dates.
    dealt = _lines_with_id_given(raw).repartitionByRange("invoice_date", *REMOVAL_KEY)
    dealt = dealt.observe(delivered, F.count(F.lit(1)).alias("raw_rows"), *_customer_id_counts())
    lines = dealt.dropDuplicates(list(LINE_COLUMNS)).observe(distinct, F.count(F.lit(1)).alias("distinct_rows"))
    clean = add_line_fields(apply_removals(lines, removals)).observe(kept, F.count(F.lit(1)).alias("clean_rows"))

    def counts(written: int) -> dict[str, int]:
        found = delivered.get | distinct.get | kept.get
        if found["clean_rows"] != written or found["raw_rows"] != raw.count():
            found = clean_row_counts(raw, removals).first().asDict() | customer_id_report(raw).first().asDict()
        return found | {"rows_removed": found["raw_rows"] - found["clean_rows"]}

    return clean, counts


def line_removal_report(distinct_clean: DataFrame, removals: DataFrame) -> DataFrame:
    """Per removal request: how many clean lines its key matches (0 when none)."""
    requests = removals.select(
        "request_id", "invoice_no", "stock_code", standard_code("stock_code").alias("_code")
    )
    matched = (
        distinct_clean.join(removal_keys(removals), list(REMOVAL_KEY), "left_semi")
        .groupBy("invoice_no", "stock_code")
        .agg(F.count(F.lit(1)).alias("lines_removed"))
        .withColumnRenamed("invoice_no", "_inv")
        .withColumnRenamed("stock_code", "_code_m")
    )
    joined = requests.join(
        matched,
        (F.col("invoice_no") == F.col("_inv")) & (F.col("_code") == F.col("_code_m")),
        "left",
    )
    return joined.select(
        "request_id",
        "invoice_no",
        "stock_code",
        F.coalesce(F.col("lines_removed"), F.lit(0)).cast("bigint").alias("lines_removed"),
    )
