"""Sales overview reports over the clean line table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import months_index
from ..functions.columns import is_cancellation, is_known_customer, is_sale, pct, ratio
from .ranking import with_percent_rank
from .topk import top_n


def _count_all() -> Column:
    return F.count(F.lit(1))


def sale_lines(clean: DataFrame) -> DataFrame:
    return clean.where(is_sale())


def dated_sale_lines(clean: DataFrame) -> DataFrame:
    return clean.where(is_sale() & F.col("invoice_date").isNotNull())


def sales_kpis(clean: DataFrame) -> DataFrame:
    """Headline figures: revenue, invoices, customers, products and averages."""
    sale = sale_lines(clean)
    per_invoice = (
        sale.where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            F.sum("line_revenue").alias("_rev"),
            _count_all().alias("_lines"),
            F.sum("quantity").alias("_units"),
        )
        .agg(
            F.sum("_rev").cast("decimal(24,2)").alias("total_revenue"),
            _count_all().alias("number_invoices"),
            F.avg("_rev").cast("double").alias("avg_invoice_value"),
            F.avg("_lines").cast("double").alias("avg_lines_per_invoice"),
            F.avg("_units").cast("double").alias("avg_items_per_invoice"),
        )
    )
    customers = clean.agg(F.count_distinct("customer_id")).scalar()
    products = sale.agg(F.count_distinct("stock_code")).scalar()
    per_customer = (
        sale.where(is_known_customer())
        .groupBy("customer_id")
        .agg(F.count_distinct("invoice_no").alias("_inv"), F.sum("line_revenue").alias("_rev"))
        .agg(
            F.avg("_inv").cast("double").alias("avg_invoices_per_customer"),
            F.avg("_rev").cast("double").alias("avg_revenue_per_customer"),
        )
    )
    return per_invoice.select(
        "total_revenue",
        "number_invoices",
        customers.alias("unique_customers"),
        products.alias("unique_products"),
        "avg_invoice_value",
        "avg_lines_per_invoice",
        "avg_items_per_invoice",
        per_customer.select("avg_invoices_per_customer").scalar().alias("avg_invoices_per_customer"),
        per_customer.select("avg_revenue_per_customer").scalar().alias("avg_revenue_per_customer"),
    )


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Sale revenue per calendar day with sales."""
    return (
        dated_sale_lines(clean)
        .groupBy(F.to_date("invoice_date").alias("revenue_date"))
        .agg(F.sum("line_revenue").alias("daily_revenue"))
    )


def avg_daily_revenue(clean: DataFrame) -> DataFrame:
    """Mean sale revenue per day with sales."""
    return daily_revenue(clean).agg(F.avg(F.col("daily_revenue").cast("double")).alias("avg_daily_revenue"))


def weekly_revenue(clean: DataFrame) -> DataFrame:
    """Sale revenue per (year, Sunday-based week)."""
    return (
        dated_sale_lines(clean)
        .groupBy("invoice_year", "invoice_week")
        .agg(F.sum("line_revenue").alias("weekly_revenue"))
    )


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Sale revenue per (year, month)."""
    return (
        dated_sale_lines(clean)
        .groupBy("invoice_year", "invoice_month")
        .agg(F.sum("line_revenue").alias("monthly_revenue"))
    )


def top_months(clean: DataFrame, n: int = 4) -> DataFrame:
    """The ``n`` months with the highest sale revenue; ties go to the earlier month."""
    monthly = monthly_revenue(clean)
    order = [F.col("monthly_revenue").desc_nulls_last(), F.col("invoice_year").asc(), F.col("invoice_month").asc()]
    return top_n(monthly, order, n)


def best_day(clean: DataFrame) -> DataFrame:
    """The day with the highest sale revenue; a tie goes to the earliest date."""
    return (
        daily_revenue(clean)
        .orderBy(F.col("daily_revenue").desc_nulls_last(), F.col("revenue_date").asc())
        .limit(1)
    )


def peak_month_per_year(clean: DataFrame) -> DataFrame:
    """Per year, the month(s) whose revenue equals the year's maximum."""
    monthly = monthly_revenue(clean)
    # Monthly rows are bounded by the calendar span, not by the data volume.
    per_year = Window.partitionBy("invoice_year")
    return (
        monthly.withColumn("_max", F.max("monthly_revenue").over(per_year))
        .where(F.col("monthly_revenue") == F.col("_max"))
        .select("invoice_year", "invoice_month", F.col("monthly_revenue").alias("peak_sales_amount"))
    )


def weekday_activity(clean: DataFrame) -> DataFrame:
    """Distinct invoices per (year, month, week, weekday), summarised per weekday."""
    cells = (
        clean.where(F.col("invoice_date").isNotNull())
        .groupBy("invoice_year", "invoice_month", "invoice_week", "invoice_day_name")
        .agg(F.count_distinct("invoice_no").alias("_n"))
    )
    return cells.groupBy(F.col("invoice_day_name").alias("day")).agg(
        F.avg("_n").cast("double").alias("avg_invoices"),
        F.max("_n").cast("bigint").alias("max_invoices"),
        F.min("_n").cast("bigint").alias("min_invoices"),
    )


def hourly_activity(clean: DataFrame) -> DataFrame:
    """Distinct sale invoices per (day, hour), summarised per hour of day."""
    cells = (
        dated_sale_lines(clean)
        .groupBy("invoice_year", "invoice_month", "invoice_day", "invoice_hour")
        .agg(F.count_distinct("invoice_no").alias("_n"))
        .where(F.col("_n") > 0)
    )
    return cells.groupBy("invoice_hour").agg(
        F.avg("_n").cast("double").alias("avg_invoices"),
        F.max("_n").cast("bigint").alias("max_invoices"),
        F.min("_n").cast("bigint").alias("min_invoices"),
    )


def _growth(df: DataFrame, order: list[str], current: str, prev: str, growth: str, growth_pct: str) -> DataFrame:
    # The input is one row per period: bounded by the calendar span.
    w = Window.orderBy(*order)
    return (
        df.withColumn(prev, F.lag(current).over(w))
        .withColumn(growth, F.col(current) - F.col(prev))
        .withColumn(growth_pct, pct(F.col(growth), F.col(prev)))
    )


def monthly_growth(clean: DataFrame) -> DataFrame:
    """Month-over-month change against the previous month that had sales."""
    monthly = monthly_revenue(clean).withColumnRenamed("monthly_revenue", "current_revenue")
    out = _growth(
        monthly,
        ["invoice_year", "invoice_month"],
        "current_revenue",
        "prev_month_revenue",
        "mon_growth",
        "mon_growth_percentage",
    )
    return out.select(
        "invoice_year",
        "invoice_month",
        "current_revenue",
        "prev_month_revenue",
        "mon_growth",
        "mon_growth_percentage",
    )


def yearly_growth(clean: DataFrame) -> DataFrame:
    """Year-over-year change of sale revenue."""
    yearly = (
        dated_sale_lines(clean)
        .groupBy("invoice_year")
        .agg(F.sum("line_revenue").alias("current_revenue"))
    )
    out = _growth(
        yearly, ["invoice_year"], "current_revenue", "prev_year_revenue", "year_growth", "year_growth_percentage"
    )
    return out.select(
        "invoice_year", "current_revenue", "prev_year_revenue", "year_growth", "year_growth_percentage"
    )


def invoice_totals(clean: DataFrame) -> DataFrame:
    """Sale revenue and units per invoice."""
    return (
        sale_lines(clean)
        .groupBy("invoice_no")
        .agg(F.sum("line_revenue").alias("revenue"), F.sum("quantity").alias("units"))
    )


def top_percentile_invoices(clean: DataFrame, p: float = 0.99) -> DataFrame:
    """Sale invoices whose value's percent rank (ascending, ties shared) exceeds ``p``."""
    per_invoice = invoice_totals(clean).select("invoice_no", "revenue")
    ranked = with_percent_rank(per_invoice, "revenue", "_prank")
    return ranked.where(F.col("_prank") > p).select("invoice_no", "revenue")


def best_invoice_per_customer(clean: DataFrame) -> DataFrame:
    """Each customer's highest-value sale invoice; a tie goes to the smallest invoice_no."""
    per_pair = (
        sale_lines(clean)
        .where(is_known_customer())
        .groupBy("customer_id", "invoice_no")
        .agg(F.sum("line_revenue").alias("highest_revenue"))
    )
    # rank = 1 per customer plans as a WindowGroupLimit, applied before the shuffle too.
    w = Window.partitionBy("customer_id").orderBy(
        F.col("highest_revenue").desc_nulls_last(), F.col("invoice_no").asc()
    )
    return (
        per_pair.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("customer_id", "invoice_no", "highest_revenue")
    )


def monthly_invoice_metrics(clean: DataFrame) -> DataFrame:
    """Per 'yyyy-MM-01' month: sale invoices, revenue and mean (invoice, timestamp) value."""
    pairs = (
        sale_lines(clean)
        .groupBy("invoice_no", "invoice_date")
        .agg(F.sum("line_revenue").alias("_pair"))
    )
    return pairs.groupBy(F.date_format("invoice_date", "yyyy-MM-01").alias("invoice_month")).agg(
        F.count_distinct("invoice_no").alias("total_invoices"),
        F.sum("_pair").cast("decimal(24,2)").alias("total_revenue"),
        F.avg("_pair").cast("double").alias("average_invoice_value"),
    )


# Invoice value buckets (upper bounds inclusive) and their labels.
VALUE_BUCKETS = (
    (150, "01. Mini Baskets (0 £ - 150 £)"),
    (350, "02. Standard Baskets (150 £ - 350 £)"),
    (700, "03. Medium Baskets (350 £ - 700 £)"),
    (2000, "04. Big Baskets (700 £ - 2000 £)"),
)
VALUE_TOP_LABEL = "05. Wholesale Orders (> 2000 £)"

# Invoice unit buckets (upper bounds inclusive) and their labels.
UNIT_BUCKETS = (
    (50, "01. Very small volume (0 - 50 art.)"),
    (200, "02. Standard Volume (51 - 200 art.)"),
    (500, "03. Average Volume (201 - 500 art.)"),
    (1000, "04. Large Volume (501 - 1000 art.)"),
)
UNIT_TOP_LABEL = "05. Industrial Volume / Wholesaler (> 1000 art.)"


def _bucket(col: Column, buckets, top_label: str) -> Column:
    expr = None
    for bound, label in buckets:
        expr = F.when(col <= bound, label) if expr is None else expr.when(col <= bound, label)
    return expr.otherwise(top_label)


def _distribution(per_invoice: DataFrame, measure: str, label: str, count_pct: str, total: str, total_pct: str, buckets, top):
    total_type = dict(per_invoice.dtypes)[measure]
    segments = per_invoice.groupBy(_bucket(F.col(measure), buckets, top).alias(label)).agg(
        F.count(F.lit(1)).alias("count_invoices"), F.sum(measure).cast(total_type).alias(total)
    )
    # At most five bucket rows: the whole-table window is tiny.
    everything = Window.partitionBy()
    return segments.select(
        label,
        "count_invoices",
        pct(F.col("count_invoices"), F.sum("count_invoices").over(everything)).alias(count_pct),
        total,
        pct(F.col(total), F.sum(total).over(everything)).alias(total_pct),
    )


def invoice_value_distribution(clean: DataFrame) -> DataFrame:
    """Sale invoices bucketed by value, with count and revenue shares."""
    return _distribution(
        invoice_totals(clean),
        "revenue",
        "invoice_segment",
        "pct_of_total_invoices",
        "segment_revenue",
        "pct_of_total_revenue",
        VALUE_BUCKETS,
        VALUE_TOP_LABEL,
    )


def invoice_quantity_distribution(clean: DataFrame) -> DataFrame:
    """Sale invoices bucketed by units, with count and unit shares."""
    return _distribution(
        invoice_totals(clean),
        "units",
        "quantity_segment",
        "pct_of_total_invoices",
        "total_items_sold",
        "pct_of_total_items",
        UNIT_BUCKETS,
        UNIT_TOP_LABEL,
    )


def cancelled_invoice_share(clean: DataFrame) -> DataFrame:
    """Share of invoices holding at least one cancellation line."""
    return clean.agg(
        F.count_distinct(F.when(is_cancellation(), F.col("invoice_no"))).alias("cancelled_invoices"),
        F.count_distinct("invoice_no").alias("total_invoices"),
    ).withColumn(
        "cancellation_invoice_rate_pct", pct(F.col("cancelled_invoices"), F.col("total_invoices"))
    )


def revenue_change_drivers(clean: DataFrame) -> DataFrame:
    """Each month's revenue change against a year earlier, split into product range, volume and price.

    Every product's month stands once for itself and once as the year-earlier
    month of the following year, so one aggregation pairs the two without a join.
    """
    lines = dated_sale_lines(clean).where(F.col("line_revenue").isNotNull()).withColumn("_month", months_index("invoice_date"))
    monthly = lines.groupBy("_month", "stock_code").agg(F.sum("line_revenue").alias("_revenue"), F.sum("quantity").alias("_units"))
    both = monthly.select("stock_code", "_revenue", "_units", F.inline(F.array(
        F.struct(F.col("_month").alias("_month"), F.lit(True).alias("_now")), F.struct((F.col("_month") + 12).alias("_month"), F.lit(False).alias("_now")),
    )))
    of = {(when, c): F.max(F.when(F.col("_now") == (when == "now"), F.col(c))).alias(f"{when}{c}") for when in ("now", "then") for c in ("_revenue", "_units")}
    products = both.groupBy("_month", "stock_code").agg(*of.values())
    now, then = F.col("now_revenue"), F.col("then_revenue")
    units, price, old_price = F.col("now_units"), ratio(now, F.col("now_units")), ratio(then, F.col("then_units"))
    kept = now.isNotNull() & then.isNotNull()

    def money(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(24,2)")

    def effect(value: Column) -> Column:
        total = F.coalesce(F.sum(F.when(kept, value)), F.lit(0.0))
        return F.when(F.abs(total) >= 0.005, total).otherwise(0.0)

    months = products.groupBy("_month").agg(
        F.sum("now_revenue").cast("decimal(24,2)").alias("revenue"), F.sum("then_revenue").cast("decimal(24,2)").alias("revenue_year_before"),
        money(F.when(then.isNull(), now)).alias("new_products"), money(F.when(now.isNull(), -then)).alias("dropped_products"),
        effect((units - F.col("then_units")) * old_price).alias("volume_effect"), effect(units * (price - old_price)).alias("price_effect"),
    )
    year, month = F.floor(F.col("_month") / 12).cast("int"), (F.col("_month") % 12 + 1).cast("int")
    compared = months.where(F.col("revenue").isNotNull() & F.col("revenue_year_before").isNotNull())
    return compared.select(year.alias("invoice_year"), month.alias("invoice_month"), *(c for c in months.columns if c != "_month"))


_CUBE_KEYS = ["invoice_year", "invoice_month", "country", "stock_code"]
_CUBE_TIMES = {"month": ["invoice_year", "invoice_month"], "year": ["invoice_year"], "all": []}
_CUBE_LEVEL = ["time_level", "by_country", "by_product"]


def _cube_distinct(lines: DataFrame, who: str, name: str) -> DataFrame:
    """How many distinct ``who`` each cell of the cube has, at all levels.

    Each ``who`` brings all its months and countries together, for each product and over all.
    So a task can count it once at every level, and only counts are shuffled from there.
    """
    place = ["invoice_year", "invoice_month", "country"]
    known = lines.where(F.col(who).isNotNull())
    places = F.collect_set(F.struct(*place)).alias("places")
    with_product = known.repartition(who, "stock_code").groupBy(who, "stock_code").agg(places)
    over_all = known.select(who, *place).distinct().groupBy(who).agg(places).withColumn("stock_code", F.lit(None).cast("string"))

    def seen(time: str, by_country: bool) -> F.Column:
        kept = [*_CUBE_TIMES[time], *(["country"] if by_country else [])]
        of = lambda p: [(p[c] if c in kept else F.when(F.lit(False), p[c])).alias(c) for c in place]
        return F.array_distinct(F.transform("places", lambda p: F.struct(F.lit(time).alias("time_level"), F.lit(by_country).alias("by_country"), *of(p))))

    every = F.inline(F.concat(*(seen(time, by_country) for time in _CUBE_TIMES for by_country in (False, True))))
    cells = (rows.select(every, "stock_code", F.lit(by).alias("by_product")) for rows, by in ((with_product, True), (over_all, False)))
    by_product, total = (c.groupBy(*_CUBE_LEVEL, *_CUBE_KEYS).agg(F.count("*").alias(name)) for c in cells)
    return by_product.union(total)


def sales_cube(clean: DataFrame) -> DataFrame:
    """Revenue, units, invoices and customers at every level of month, country and product."""
    keys = _CUBE_KEYS
    sets = [[*time, *country, *code] for time in _CUBE_TIMES.values() for country in ([], ["country"]) for code in ([], ["stock_code"])]
    lines = sale_lines(clean).select(*keys, "line_revenue", "quantity", "invoice_no", "customer_id")
    finest = lines.groupBy(*keys).agg(F.sum("line_revenue").alias("revenue"), F.sum("quantity").alias("units"))
    sums = finest.groupingSets([[F.col(c) for c in s] for s in sets], *(F.col(c) for c in keys)).agg(
        F.when(F.grouping("invoice_month") == 0, "month").when(F.grouping("invoice_year") == 0, "year").otherwise("all").alias("time_level"),
        (F.grouping("country") == 0).alias("by_country"), (F.grouping("stock_code") == 0).alias("by_product"),
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"),
    )
    parts = [sums, _cube_distinct(lines, "invoice_no", "invoices"), _cube_distinct(lines, "customer_id", "customers")]
    cube = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    return cube.groupBy(*_CUBE_LEVEL, *keys).agg(
        total("revenue").cast("decimal(24,2)").alias("revenue"), *(total(c).alias(c) for c in ("units", "invoices", "customers"))
    )
