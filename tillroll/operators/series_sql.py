"""Reference SQL (DuckDB dialect) for time-series, demand, basket and cancellation reports."""

from .cleaning_sql import CLEAN_LINES_CTE

_SALE = "transaction_type = 'Sale'"
_DAILY = f"""
, d AS (SELECT CAST(invoice_date AS DATE) AS revenue_date, sum(line_revenue) AS daily_rev
        FROM clean WHERE {_SALE} AND invoice_date IS NOT NULL GROUP BY 1)
"""

CUMULATIVE_REVENUE_SQL = (
    CLEAN_LINES_CTE
    + _DAILY
    + "SELECT revenue_date, daily_rev, sum(daily_rev) OVER (ORDER BY revenue_date) AS cumulative_revenue FROM d"
)

ROLLING_REVENUE_SQL = (
    CLEAN_LINES_CTE
    + _DAILY
    + """
, cal AS (SELECT CAST(unnest(generate_series(min(revenue_date), max(revenue_date), INTERVAL 1 DAY)) AS DATE)
            AS revenue_date FROM d),
f AS (SELECT cal.revenue_date, COALESCE(d.daily_rev, 0) AS daily_rev FROM cal LEFT JOIN d USING (revenue_date))
SELECT revenue_date, daily_rev,
       sum(daily_rev) OVER (ORDER BY revenue_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_30_day_revenue,
       avg(daily_rev) OVER (ORDER BY revenue_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_average_7_day
FROM f
"""
)

DAILY_CHANGE_SQL = (
    CLEAN_LINES_CTE
    + _DAILY
    + """
, l AS (SELECT *, lag(daily_rev) OVER (ORDER BY revenue_date) AS prev_day_rev FROM d)
SELECT revenue_date, daily_rev, prev_day_rev, daily_rev - prev_day_rev AS absolute_change,
       100.0 * (daily_rev - prev_day_rev) / NULLIF(prev_day_rev, 0) AS percentage_change
FROM l
"""
)

MONTHLY_CHANGE_SQL = (
    CLEAN_LINES_CTE
    + f"""
, m AS (SELECT COALESCE(strftime(invoice_date, '%Y-%m'), 'Unknown') AS revenue_month, sum(line_revenue) AS monthly_rev
        FROM clean WHERE {_SALE} GROUP BY 1),
l AS (SELECT *, lag(monthly_rev) OVER (ORDER BY revenue_month) AS prev_month_rev FROM m)
SELECT revenue_month, monthly_rev, prev_month_rev, monthly_rev - prev_month_rev AS absolute_change,
       100.0 * (monthly_rev - prev_month_rev) / NULLIF(prev_month_rev, 0) AS percentage_change
FROM l
"""
)

NEW_VS_RETURNING_REVENUE_SQL = (
    CLEAN_LINES_CTE
    + f"""
, l AS (SELECT * FROM clean WHERE {_SALE} AND customer_id IS NOT NULL AND invoice_date IS NOT NULL),
f AS (SELECT customer_id, CAST(min(invoice_date) AS DATE) AS first_day FROM l GROUP BY 1)
SELECT CAST(l.invoice_date AS DATE) AS revenue_date,
       COALESCE(sum(line_revenue) FILTER (WHERE CAST(l.invoice_date AS DATE) = f.first_day), 0) AS new_customer_revenue,
       COALESCE(sum(line_revenue) FILTER (WHERE CAST(l.invoice_date AS DATE) <> f.first_day), 0)
         AS returning_customer_revenue
FROM l JOIN f USING (customer_id) GROUP BY 1
"""
)

PRODUCT_CONCENTRATION_SQL = (
    CLEAN_LINES_CTE
    + f"""
, p AS (SELECT stock_code, sum(line_revenue) AS total_product_revenue FROM clean WHERE {_SALE} GROUP BY 1),
t AS (SELECT sum(total_product_revenue) AS total FROM p)
SELECT stock_code, total_product_revenue, 100.0 * total_product_revenue / total AS revenue_share_pct,
       100.0 * sum(total_product_revenue) OVER (ORDER BY total_product_revenue DESC NULLS LAST
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / total AS cumulative_revenue_share_pct
FROM p, t
"""
)

_MONTHLY_STATS = f"""
, mq AS (SELECT stock_code, invoice_year, invoice_month, sum(quantity) AS q
         FROM clean WHERE {_SALE} AND invoice_date IS NOT NULL GROUP BY 1, 2, 3),
st AS (SELECT stock_code, avg(q) AS avg_monthly_demand, stddev_pop(q) AS demand_volatility,
              stddev_pop(q) / NULLIF(avg(q), 0) AS coefficient_of_variation FROM mq GROUP BY 1)
"""

MONTHLY_DEMAND_STATS_SQL = (
    CLEAN_LINES_CTE
    + _MONTHLY_STATS
    + f"""
, tot AS (SELECT stock_code, sum(quantity) AS total_quantity_sold FROM clean WHERE {_SALE} GROUP BY 1)
SELECT st.stock_code, tot.total_quantity_sold, avg_monthly_demand, demand_volatility, coefficient_of_variation
FROM st LEFT JOIN tot ON st.stock_code IS NOT DISTINCT FROM tot.stock_code
"""
)

STEADY_AND_VOLATILE_DEMAND_SQL = (
    CLEAN_LINES_CTE
    + _MONTHLY_STATS
    + """
SELECT 'steady' AS kind, * FROM st WHERE avg_monthly_demand > 100
UNION ALL
SELECT 'volatile' AS kind, * FROM st WHERE avg_monthly_demand > 10
"""
)

DEMAND_TREND_SQL = (
    CLEAN_LINES_CTE
    + f"""
, y AS (SELECT min(invoice_year) AS y0, max(invoice_year) AS y1 FROM clean),
p AS (
  SELECT stock_code,
         COALESCE(sum(quantity) FILTER (WHERE invoice_year = (SELECT y0 FROM y)), 0) AS first_half_qty,
         COALESCE(sum(quantity) FILTER (WHERE invoice_year = (SELECT y1 FROM y)), 0) AS second_half_qty
  FROM clean WHERE {_SALE} GROUP BY 1
)
SELECT stock_code, first_half_qty, second_half_qty, second_half_qty - first_half_qty AS net_change,
       100.0 * (second_half_qty - first_half_qty) / NULLIF(first_half_qty, 0) AS change_pct,
       CASE WHEN second_half_qty > first_half_qty THEN 'rising' ELSE 'falling' END AS trend,
       second_half_qty < first_half_qty AND second_half_qty < 20 AS low_and_falling
FROM p WHERE second_half_qty <> first_half_qty
"""
)

SEASONAL_DEMAND_SQL = (
    CLEAN_LINES_CTE
    + f"""
, q AS (SELECT stock_code, invoice_quarter, sum(quantity) AS quarter_qty
        FROM clean WHERE {_SALE} AND invoice_date IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, sum(quarter_qty) OVER (PARTITION BY stock_code) AS total_qty FROM q)
SELECT stock_code, invoice_quarter AS peak_quarter, quarter_qty, total_qty, 100.0 * quarter_qty / total_qty AS share_pct
FROM t WHERE total_qty <> 0 AND quarter_qty * 1.0 / total_qty > 0.45
"""
)

DEMAND_SPIKES_SQL = (
    CLEAN_LINES_CTE
    + f"""
, d AS (SELECT stock_code, CAST(invoice_date AS DATE) AS order_date, sum(quantity) AS spiked_quantity
        FROM clean WHERE {_SALE} AND invoice_date IS NOT NULL AND stock_code IS NOT NULL GROUP BY 1, 2),
s AS (SELECT stock_code, avg(spiked_quantity) AS m, stddev_pop(spiked_quantity) AS sd FROM d GROUP BY 1)
SELECT d.stock_code, order_date, spiked_quantity, m AS historical_avg_day, (spiked_quantity - m) / sd AS z_score
FROM d JOIN s USING (stock_code)
WHERE m > 5 AND spiked_quantity > m + 3 * sd
"""
)

_CURVE = f"""
, p AS (SELECT stock_code, sum(line_revenue) AS total_rev,
               stddev_pop(quantity) / NULLIF(avg(quantity), 0) AS volatility_score
        FROM clean WHERE {_SALE} GROUP BY 1),
c AS (SELECT *, sum(total_rev) OVER (ORDER BY total_rev DESC NULLS LAST
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 1.0 / (SELECT sum(total_rev) FROM p) AS running,
             (SELECT sum(total_rev) FROM p) AS total
      FROM p)
"""

ABC_CLASSES_SQL = (
    CLEAN_LINES_CTE
    + _CURVE
    + """
SELECT stock_code, total_rev, 100.0 * total_rev / total AS revenue_share_pct,
       CASE WHEN running <= 0.80 THEN 'A' WHEN running <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM c
"""
)

MONITORING_PRIORITY_SQL = (
    CLEAN_LINES_CTE
    + _CURVE
    + """
SELECT stock_code, total_rev, volatility_score, 'High Priority (A-Class & Volatile)' AS monitoring_status
FROM c WHERE running <= 0.80 AND volatility_score > 1.0
"""
)

PRODUCT_LIFECYCLE_SQL = (
    CLEAN_LINES_CTE
    + f"""
, l AS (SELECT * FROM clean WHERE {_SALE} AND invoice_date IS NOT NULL),
mx AS (SELECT max(invoice_date) AS m FROM l),
b AS (
  SELECT stock_code, CAST(min(invoice_date) AS DATE) AS first_sale_date, CAST(max(invoice_date) AS DATE) AS last_sale_date, max(invoice_date) AS last_sale,
         avg(quantity) AS average_quantity, stddev_pop(quantity) / NULLIF(avg(quantity), 0) AS stability_index
  FROM l GROUP BY 1
),
q AS (
  SELECT stock_code, invoice_year, invoice_quarter, sum(quantity) AS qty,
         row_number() OVER (PARTITION BY stock_code ORDER BY invoice_year DESC, invoice_quarter DESC) AS rn
  FROM l GROUP BY 1, 2, 3
),
lt AS (SELECT stock_code, max(qty) FILTER (WHERE rn = 1) AS current_qty, max(qty) FILTER (WHERE rn = 2) AS previous_qty
       FROM q GROUP BY 1),
j AS (
  SELECT b.*, lt.previous_qty, lt.current_qty, mx.m,
         date_diff('day', first_sale_date, last_sale_date) AS active
  FROM b LEFT JOIN lt ON b.stock_code IS NOT DISTINCT FROM lt.stock_code CROSS JOIN mx
)
SELECT stock_code, first_sale_date, last_sale_date, CAST(active AS INTEGER) AS active_selling_days,
       CAST(date_diff('day', last_sale_date, CAST(m AS DATE)) AS INTEGER) AS days_since_last_sale,
       previous_qty, current_qty, current_qty - previous_qty AS volume_change,
       100.0 * (current_qty - previous_qty) / NULLIF(previous_qty, 0) AS growth_pct,
       average_quantity, stability_index,
       CASE WHEN date_diff('day', first_sale_date, CAST(m AS DATE)) < 90 THEN 'Newly Introduced'
            WHEN active >= 180 THEN 'Mature' ELSE 'Developing' END AS lifecycle_stage,
       CASE WHEN previous_qty IS NULL THEN 'Insufficient History' WHEN current_qty > previous_qty THEN 'Growing'
            WHEN current_qty < previous_qty THEN 'Declining' ELSE 'Stable' END AS demand_trend,
       CASE WHEN last_sale < m - INTERVAL 90 DAY THEN 'Inactive' ELSE 'Active' END AS activity_status,
       CASE WHEN active < 90 THEN 'Short-Term' WHEN active <= 364 THEN 'Medium-Term' ELSE 'Long-Term' END
         AS selling_longevity
FROM j
"""
)

_BASKETS = f"""
, bi AS (SELECT DISTINCT invoice_no, stock_code FROM clean WHERE {_SALE} AND stock_code IS NOT NULL),
pairs AS (
  SELECT a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS pair_baskets
  FROM bi a JOIN bi b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
  GROUP BY 1, 2
)
"""

PAIR_COUNTS_SQL = (
    CLEAN_LINES_CTE + _BASKETS + "SELECT product_a, product_b, pair_baskets AS times_purchased_together FROM pairs"
)

PAIR_RULES_SQL = (
    CLEAN_LINES_CTE
    + _BASKETS
    + """
, n AS (SELECT count(DISTINCT invoice_no) AS n FROM clean WHERE transaction_type = 'Sale'),
ib AS (SELECT stock_code, count(*) AS c FROM bi GROUP BY 1)
SELECT product_a, product_b, pair_baskets,
       pair_baskets * 1.0 / n AS support, 100.0 * pair_baskets / n AS support_pct,
       pair_baskets * 1.0 / a.c AS confidence_a_to_b, pair_baskets * 1.0 / b.c AS confidence_b_to_a,
       pair_baskets * 1.0 * n / (a.c * b.c) AS lift
FROM pairs JOIN ib a ON a.stock_code = product_a JOIN ib b ON b.stock_code = product_b, n
"""
)

PAIRS_BY_COUNTRY_SQL = (
    CLEAN_LINES_CTE
    + f"""
, bi AS (SELECT DISTINCT invoice_no, country, stock_code FROM clean
         WHERE {_SALE} AND stock_code IS NOT NULL AND country IS NOT NULL),
t AS (SELECT country, count(DISTINCT invoice_no) AS t FROM bi GROUP BY 1),
pairs AS (
  SELECT a.country, a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS n
  FROM bi a JOIN bi b ON a.invoice_no = b.invoice_no AND a.country = b.country AND a.stock_code < b.stock_code
  GROUP BY 1, 2, 3
)
SELECT country, product_a, product_b, n AS times_purchased_together, n * 1.0 / t AS country_support,
       100.0 * n / t AS country_support_pct
FROM pairs JOIN t USING (country)
"""
)

CANCELLATION_SHARE_SQL = (
    CLEAN_LINES_CTE
    + """
SELECT count(*) AS total_transactions,
       count(*) FILTER (WHERE transaction_type = 'Cancellation') AS cancellation_transactions,
       100.0 * count(*) FILTER (WHERE transaction_type = 'Cancellation') / count(*) AS cancellation_rate_pct,
       sum(line_revenue) AS total_transaction_value,
       sum(line_revenue) FILTER (WHERE transaction_type = 'Cancellation') AS cancellation_value,
       100.0 * sum(line_revenue) FILTER (WHERE transaction_type = 'Cancellation') / NULLIF(sum(line_revenue), 0)
         AS cancellation_value_pct
FROM clean
"""
)

_RATES = """count(*) AS total_transactions,
       count(*) FILTER (WHERE transaction_type = 'Cancellation') AS cancellation_transactions,
       100.0 * count(*) FILTER (WHERE transaction_type = 'Cancellation') / count(*) AS cancellation_rate_pct"""

CANCELLATION_BY_PRODUCT_SQL = (
    CLEAN_LINES_CTE
    + f"""
SELECT stock_code, description, {_RATES}
FROM clean WHERE regexp_matches(stock_code, '^[0-9]{{5}}') GROUP BY 1, 2 HAVING count(*) >= 10
"""
)

CANCELLATION_BY_CUSTOMER_SQL = (
    CLEAN_LINES_CTE
    + f"""
SELECT customer_id, {_RATES}
FROM clean WHERE customer_id IS NOT NULL GROUP BY 1
HAVING count(*) >= 10 AND count(*) FILTER (WHERE transaction_type = 'Cancellation') >= 2
"""
)

CANCELLATION_BY_COUNTRY_SQL = (
    CLEAN_LINES_CTE
    + f"""
SELECT country, {_RATES} FROM clean WHERE country IS NOT NULL GROUP BY 1 HAVING count(*) >= 50
"""
)

CANCELLATION_BY_MONTH_SQL = (
    CLEAN_LINES_CTE
    + f"""
SELECT invoice_year, invoice_month, invoice_month_name, {_RATES} FROM clean GROUP BY 1, 2, 3
"""
)

BASKET_SIZE_DISTRIBUTION_SQL = (
    CLEAN_LINES_CTE
    + f"""
, i AS (SELECT invoice_no, count(DISTINCT stock_code) AS distinct_products, sum(line_revenue) AS revenue FROM clean WHERE {_SALE} GROUP BY 1),
s AS (SELECT distinct_products, count(*) AS count_invoices, coalesce(sum(revenue), 0) AS segment_revenue FROM i GROUP BY 1)
SELECT distinct_products, count_invoices, 100.0 * count_invoices / sum(count_invoices) OVER () AS pct_of_total_invoices,
       segment_revenue, 100.0 * segment_revenue / NULLIF(sum(segment_revenue) OVER (), 0) AS pct_of_total_revenue,
       count_invoices * distinct_products * (distinct_products - 1) // 2 AS product_pairs
FROM s
"""
)

PRODUCT_RECOMMENDATIONS_SQL = (
    CLEAN_LINES_CTE
    + f"""
, l AS (SELECT * FROM clean WHERE {_SALE} AND regexp_matches(stock_code, '^[0-9]{{5}}')),
bi AS (SELECT DISTINCT invoice_no, stock_code FROM l),
ib AS (SELECT stock_code, count(*) AS c FROM bi GROUP BY 1),
p AS (
  SELECT a.stock_code AS a, b.stock_code AS b, count(*) AS n FROM bi a JOIN bi b USING (invoice_no)
  WHERE a.stock_code <> b.stock_code GROUP BY 1, 2 HAVING count(*) >= 10
),
own AS (SELECT DISTINCT customer_id, stock_code FROM l WHERE customer_id IS NOT NULL),
c AS (
  SELECT customer_id, b, a, p.n * 1.0 / ib.c AS confidence,
         row_number() OVER (PARTITION BY customer_id, b ORDER BY p.n * 1.0 / ib.c DESC, a) AS best
  FROM own JOIN p ON p.a = own.stock_code JOIN ib ON ib.stock_code = p.a
  WHERE NOT EXISTS (SELECT 1 FROM own o WHERE o.customer_id = own.customer_id AND o.stock_code = p.b)
),
k AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, b) AS rank_no FROM c WHERE best = 1)
SELECT customer_id, rank_no, b AS stock_code, confidence, a AS because_of FROM k WHERE rank_no <= 5
"""
)
