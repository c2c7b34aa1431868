"""Reference SQL (DuckDB dialect) for the sales overview reports."""

from .cleaning_sql import CLEAN_LINES_CTE

_SALE = "transaction_type = 'Sale'"

SALES_KPIS_SQL = (
    CLEAN_LINES_CTE
    + f"""
, inv AS (
  SELECT invoice_no, sum(line_revenue) AS rev, count(*) AS lines, sum(quantity) AS units
  FROM clean WHERE {_SALE} GROUP BY 1
),
cust AS (
  SELECT customer_id, count(DISTINCT invoice_no) AS n, sum(line_revenue) AS rev
  FROM clean WHERE {_SALE} AND customer_id IS NOT NULL GROUP BY 1
)
SELECT (SELECT sum(line_revenue) FROM clean WHERE {_SALE}) AS total_revenue,
       (SELECT count(DISTINCT invoice_no) FROM clean WHERE {_SALE}) AS number_invoices,
       (SELECT count(DISTINCT customer_id) FROM clean) AS unique_customers,
       (SELECT count(DISTINCT stock_code) FROM clean WHERE {_SALE}) AS unique_products,
       (SELECT avg(rev) FROM inv) AS avg_invoice_value,
       (SELECT avg(lines) FROM inv) AS avg_lines_per_invoice,
       (SELECT avg(units) FROM inv) AS avg_items_per_invoice,
       (SELECT avg(n) FROM cust) AS avg_invoices_per_customer,
       (SELECT avg(rev) FROM cust) AS avg_revenue_per_customer
"""
)

DAILY_REVENUE_SQL = (
    CLEAN_LINES_CTE
    + f"""
SELECT CAST(invoice_date AS DATE) AS revenue_date, sum(line_revenue) AS daily_revenue
FROM clean WHERE {_SALE} AND invoice_date IS NOT NULL GROUP BY 1
"""
)

AVG_DAILY_REVENUE_SQL = (
    CLEAN_LINES_CTE
    + f"""
SELECT avg(r) AS avg_daily_revenue FROM (
  SELECT CAST(sum(line_revenue) AS DOUBLE) AS r FROM clean
  WHERE {_SALE} AND invoice_date IS NOT NULL GROUP BY CAST(invoice_date AS DATE))
"""
)

WEEKLY_REVENUE_SQL = (
    CLEAN_LINES_CTE
    + f"""
SELECT invoice_year, invoice_week, sum(line_revenue) AS weekly_revenue
FROM clean WHERE {_SALE} AND invoice_date IS NOT NULL GROUP BY 1, 2
"""
)

_MONTHLY = f"""
, monthly AS (
  SELECT invoice_year, invoice_month, sum(line_revenue) AS monthly_revenue
  FROM clean WHERE {_SALE} AND invoice_date IS NOT NULL GROUP BY 1, 2
)
"""

MONTHLY_REVENUE_SQL = CLEAN_LINES_CTE + _MONTHLY + "SELECT * FROM monthly"

TOP_MONTHS_SQL = (
    CLEAN_LINES_CTE
    + _MONTHLY
    + """
SELECT CAST(row_number() OVER (ORDER BY monthly_revenue DESC, invoice_year, invoice_month) AS INTEGER) AS rank_no,
       invoice_year, invoice_month, monthly_revenue
FROM monthly
ORDER BY rank_no LIMIT 4
"""
)

BEST_DAY_SQL = (
    CLEAN_LINES_CTE
    + f"""
SELECT CAST(invoice_date AS DATE) AS revenue_date, sum(line_revenue) AS daily_revenue
FROM clean WHERE {_SALE} AND invoice_date IS NOT NULL GROUP BY 1
ORDER BY daily_revenue DESC, revenue_date LIMIT 1
"""
)

PEAK_MONTH_PER_YEAR_SQL = (
    CLEAN_LINES_CTE
    + _MONTHLY
    + """
SELECT invoice_year, invoice_month, monthly_revenue AS peak_sales_amount
FROM monthly m
WHERE monthly_revenue = (SELECT max(monthly_revenue) FROM monthly x WHERE x.invoice_year = m.invoice_year)
"""
)

WEEKDAY_ACTIVITY_SQL = (
    CLEAN_LINES_CTE
    + """
, cells AS (
  SELECT invoice_year, invoice_month, invoice_week, invoice_day_name, count(DISTINCT invoice_no) AS n
  FROM clean WHERE invoice_date IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT invoice_day_name AS day, avg(n) AS avg_invoices, max(n) AS max_invoices, min(n) AS min_invoices
FROM cells GROUP BY 1
"""
)

HOURLY_ACTIVITY_SQL = (
    CLEAN_LINES_CTE
    + f"""
, cells AS (
  SELECT invoice_year, invoice_month, invoice_day, invoice_hour, count(DISTINCT invoice_no) AS n
  FROM clean WHERE {_SALE} AND invoice_date IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT invoice_hour, avg(n) AS avg_invoices, max(n) AS max_invoices, min(n) AS min_invoices
FROM cells GROUP BY 1
"""
)

MONTHLY_GROWTH_SQL = (
    CLEAN_LINES_CTE
    + _MONTHLY
    + """
, g AS (
  SELECT invoice_year, invoice_month, monthly_revenue AS current_revenue,
         lag(monthly_revenue) OVER (ORDER BY invoice_year, invoice_month) AS prev_month_revenue
  FROM monthly
)
SELECT *, current_revenue - prev_month_revenue AS mon_growth,
       100.0 * (current_revenue - prev_month_revenue) / NULLIF(prev_month_revenue, 0) AS mon_growth_percentage
FROM g
"""
)

YEARLY_GROWTH_SQL = (
    CLEAN_LINES_CTE
    + f"""
, y AS (
  SELECT invoice_year, sum(line_revenue) AS current_revenue
  FROM clean WHERE {_SALE} AND invoice_date IS NOT NULL GROUP BY 1
),
g AS (SELECT *, lag(current_revenue) OVER (ORDER BY invoice_year) AS prev_year_revenue FROM y)
SELECT invoice_year, current_revenue, prev_year_revenue, current_revenue - prev_year_revenue AS year_growth,
       100.0 * (current_revenue - prev_year_revenue) / NULLIF(prev_year_revenue, 0) AS year_growth_percentage
FROM g
"""
)

TOP_PERCENTILE_INVOICES_SQL = (
    CLEAN_LINES_CTE
    + f"""
, inv AS (SELECT invoice_no, sum(line_revenue) AS revenue FROM clean WHERE {_SALE} GROUP BY 1),
r AS (SELECT *, percent_rank() OVER (ORDER BY revenue ASC NULLS FIRST) AS pr FROM inv)
SELECT invoice_no, revenue FROM r WHERE pr > 0.99
"""
)

BEST_INVOICE_PER_CUSTOMER_SQL = (
    CLEAN_LINES_CTE
    + f"""
, pairs AS (
  SELECT customer_id, invoice_no, sum(line_revenue) AS highest_revenue
  FROM clean WHERE {_SALE} AND customer_id IS NOT NULL GROUP BY 1, 2
)
SELECT customer_id, invoice_no, highest_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY highest_revenue DESC NULLS LAST, invoice_no) AS rn
  FROM pairs) WHERE rn = 1
"""
)

MONTHLY_INVOICE_METRICS_SQL = (
    CLEAN_LINES_CTE
    + f"""
, pairs AS (
  SELECT invoice_no, invoice_date, sum(line_revenue) AS v FROM clean WHERE {_SALE} GROUP BY 1, 2
)
SELECT strftime(invoice_date, '%Y-%m-01') AS invoice_month, count(DISTINCT invoice_no) AS total_invoices,
       sum(v) AS total_revenue, avg(v) AS average_invoice_value
FROM pairs GROUP BY 1
"""
)

INVOICE_VALUE_DISTRIBUTION_SQL = (
    CLEAN_LINES_CTE
    + f"""
, inv AS (SELECT invoice_no, sum(line_revenue) AS v FROM clean WHERE {_SALE} GROUP BY 1),
b AS (
  SELECT CASE WHEN v <= 150 THEN '01. Mini Baskets (0 £ - 150 £)'
              WHEN v <= 350 THEN '02. Standard Baskets (150 £ - 350 £)'
              WHEN v <= 700 THEN '03. Medium Baskets (350 £ - 700 £)'
              WHEN v <= 2000 THEN '04. Big Baskets (700 £ - 2000 £)'
              ELSE '05. Wholesale Orders (> 2000 £)' END AS invoice_segment, v
  FROM inv
)
SELECT invoice_segment, count(*) AS count_invoices,
       100.0 * count(*) / (SELECT count(*) FROM inv) AS pct_of_total_invoices,
       sum(v) AS segment_revenue,
       100.0 * sum(v) / (SELECT sum(v) FROM inv) AS pct_of_total_revenue
FROM b GROUP BY 1
"""
)

INVOICE_QUANTITY_DISTRIBUTION_SQL = (
    CLEAN_LINES_CTE
    + f"""
, inv AS (SELECT invoice_no, sum(quantity) AS u FROM clean WHERE {_SALE} GROUP BY 1),
b AS (
  SELECT CASE WHEN u <= 50 THEN '01. Very small volume (0 - 50 art.)'
              WHEN u <= 200 THEN '02. Standard Volume (51 - 200 art.)'
              WHEN u <= 500 THEN '03. Average Volume (201 - 500 art.)'
              WHEN u <= 1000 THEN '04. Large Volume (501 - 1000 art.)'
              ELSE '05. Industrial Volume / Wholesaler (> 1000 art.)' END AS quantity_segment, u
  FROM inv
)
SELECT quantity_segment, count(*) AS count_invoices,
       100.0 * count(*) / (SELECT count(*) FROM inv) AS pct_of_total_invoices,
       sum(u) AS total_items_sold,
       100.0 * sum(u) / (SELECT sum(u) FROM inv) AS pct_of_total_items
FROM b GROUP BY 1
"""
)

CANCELLED_INVOICE_SHARE_SQL = (
    CLEAN_LINES_CTE
    + """
SELECT count(DISTINCT invoice_no) FILTER (WHERE transaction_type = 'Cancellation') AS cancelled_invoices,
       count(DISTINCT invoice_no) AS total_invoices,
       100.0 * count(DISTINCT invoice_no) FILTER (WHERE transaction_type = 'Cancellation')
         / count(DISTINCT invoice_no) AS cancellation_invoice_rate_pct
FROM clean
"""
)

REVENUE_CHANGE_DRIVERS_SQL = (
    CLEAN_LINES_CTE
    + """
, p AS (
  SELECT date_trunc('month', invoice_date) AS m, coalesce(stock_code, '') AS code, sum(line_revenue) AS r, sum(quantity) AS u
  FROM clean WHERE transaction_type = 'Sale' AND invoice_date IS NOT NULL AND line_revenue IS NOT NULL GROUP BY 1, 2
),
t AS (SELECT m, sum(r) AS r FROM p GROUP BY 1),
j AS (
  SELECT coalesce(a.m, b.m + INTERVAL 1 YEAR) AS m, a.r AS ar, b.r AS br, a.u AS au, b.u AS bu
  FROM p a FULL JOIN p b ON a.m = b.m + INTERVAL 1 YEAR AND a.code = b.code
),
e AS (
  SELECT m, coalesce(sum(ar) FILTER (WHERE br IS NULL), 0) AS new_products, coalesce(-sum(br) FILTER (WHERE ar IS NULL), 0) AS dropped_products,
         coalesce(sum((au - bu) * (br::DOUBLE / bu)), 0) AS volume_effect, coalesce(sum(au * (ar::DOUBLE / au - br::DOUBLE / bu)), 0) AS price_effect
  FROM j GROUP BY 1
)
SELECT year(e.m) AS invoice_year, month(e.m) AS invoice_month, a.r AS revenue, b.r AS revenue_year_before, new_products, dropped_products,
       CASE WHEN abs(volume_effect) < 0.005 THEN 0 ELSE volume_effect END AS volume_effect,
       CASE WHEN abs(price_effect) < 0.005 THEN 0 ELSE price_effect END AS price_effect
FROM e JOIN t a ON a.m = e.m JOIN t b ON b.m + INTERVAL 1 YEAR = e.m
"""
)

SALES_CUBE_SQL = (
    CLEAN_LINES_CTE
    + """
SELECT CASE WHEN grouping(invoice_month) = 0 THEN 'month' WHEN grouping(invoice_year) = 0 THEN 'year' ELSE 'all' END AS time_level,
       grouping(country) = 0 AS by_country, grouping(stock_code) = 0 AS by_product, invoice_year, invoice_month, country, stock_code,
       coalesce(sum(line_revenue), 0) AS revenue, coalesce(sum(quantity), 0) AS units,
       count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS customers
FROM clean WHERE transaction_type = 'Sale'
GROUP BY GROUPING SETS ((invoice_year, invoice_month), (invoice_year), ()), GROUPING SETS ((country), ()), GROUPING SETS ((stock_code), ())
"""
)
