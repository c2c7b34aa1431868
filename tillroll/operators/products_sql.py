"""Reference SQL (DuckDB dialect) for the product and country reports."""

from .cleaning_sql import CLEAN_LINES_CTE

_PRODUCT = "transaction_type = 'Sale' AND regexp_matches(stock_code, '^[0-9]{5}')"
_PROD = _PRODUCT + " AND customer_id IS NOT NULL"
_PAIR_ORDER = "stock_code ASC NULLS FIRST, description ASC NULLS FIRST"

PRODUCT_SALES_SQL = (
    CLEAN_LINES_CTE
    + """
SELECT stock_code, description, sum(quantity) AS total_units_sold, sum(line_revenue) AS total_revenue
FROM clean
WHERE transaction_type = 'Sale' AND stock_code IS NOT NULL
  AND stock_code NOT IN ('POST', 'DOT', 'M', 'BANK CHARGES', 'D', 'CRUK', 'AMAZONFEE')
GROUP BY 1, 2
"""
)

HIGHEST_PRICE_PRODUCTS_SQL = (
    CLEAN_LINES_CTE
    + f"""
, p AS (SELECT stock_code, description, max(unit_price) AS highest_selling_price FROM clean WHERE {_PRODUCT} GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY highest_selling_price DESC NULLS LAST, {_PAIR_ORDER}) AS INTEGER) AS rank_no, *
FROM p ORDER BY rank_no LIMIT 10
"""
)

PRODUCT_CONTRIBUTION_SQL = (
    CLEAN_LINES_CTE
    + f"""
, p AS (
  SELECT stock_code, description, count(DISTINCT invoice_no) AS number_of_orders,
         sum(quantity) AS total_quantity_sold, sum(line_revenue) AS total_product_revenue
  FROM clean WHERE {_PRODUCT} GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY total_product_revenue DESC NULLS LAST, {_PAIR_ORDER}) AS INTEGER) AS rank_no,
       *, 100.0 * total_product_revenue / (SELECT sum(total_product_revenue) FROM p) AS pct_of_total_revenue
FROM p ORDER BY rank_no LIMIT 10
"""
)

ABOVE_AVERAGE_PRODUCTS_SQL = (
    CLEAN_LINES_CTE
    + f"""
, p AS (SELECT stock_code, description, sum(line_revenue) AS product_revenue FROM clean WHERE {_PRODUCT} GROUP BY 1, 2)
SELECT *, (SELECT avg(product_revenue) FROM p) AS global_average_revenue
FROM p WHERE product_revenue > (SELECT avg(product_revenue) FROM p)
"""
)

SINGLE_CUSTOMER_PRODUCTS_SQL = (
    CLEAN_LINES_CTE
    + f"""
SELECT stock_code, description, count(DISTINCT customer_id) AS unique_customers_count,
       count(DISTINCT invoice_no) AS total_orders, sum(quantity) AS total_quantity_purchased,
       sum(line_revenue) AS total_revenue_generated
FROM clean WHERE {_PROD}
GROUP BY 1, 2 HAVING count(DISTINCT customer_id) = 1
"""
)

REPEAT_PRODUCTS_SQL = (
    CLEAN_LINES_CTE
    + f"""
, cp AS (
  SELECT customer_id, stock_code, description, count(DISTINCT invoice_no) AS n
  FROM clean WHERE {_PROD} GROUP BY 1, 2, 3 HAVING count(DISTINCT invoice_no) > 1
),
loyal AS (
  SELECT stock_code, description, count(*) AS total_loyal_customers, max(n) AS max_repurchases_by_single_customer
  FROM cp GROUP BY 1, 2
),
code AS (
  SELECT stock_code, count(DISTINCT invoice_no) AS total_distinct_invoices, sum(quantity) AS total_quantity_sold
  FROM clean WHERE {_PRODUCT} GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY l.total_loyal_customers DESC, l.stock_code ASC NULLS FIRST,
         l.description ASC NULLS FIRST) AS INTEGER) AS rank_no,
       l.stock_code, l.description, l.total_loyal_customers, l.max_repurchases_by_single_customer,
       c.total_distinct_invoices, c.total_quantity_sold
FROM loyal l JOIN code c ON l.stock_code = c.stock_code
ORDER BY rank_no LIMIT 10
"""
)

QUARTERLY_PRODUCT_GROWTH_SQL = (
    CLEAN_LINES_CTE
    + f"""
, q AS (
  SELECT stock_code, description, invoice_year, invoice_quarter, sum(line_revenue) AS current_revenue
  FROM clean WHERE {_PRODUCT} AND invoice_date IS NOT NULL GROUP BY 1, 2, 3, 4
),
l AS (
  SELECT *, lag(current_revenue) OVER (PARTITION BY stock_code
           ORDER BY invoice_year, invoice_quarter, description ASC NULLS FIRST) AS previous_revenue
  FROM q
),
g AS (
  SELECT stock_code, description, CAST(invoice_year AS VARCHAR) || ' - Q' || CAST(invoice_quarter AS VARCHAR) AS period,
         current_revenue, previous_revenue, current_revenue - previous_revenue AS quarterly_absolute_growth,
         100.0 * (current_revenue - previous_revenue) / NULLIF(previous_revenue, 0) AS quarterly_growth_pct
  FROM l WHERE previous_revenue >= 100
)
SELECT CAST(row_number() OVER (ORDER BY quarterly_absolute_growth DESC, stock_code ASC NULLS FIRST, period,
         description ASC NULLS FIRST) AS INTEGER) AS rank_no, *
FROM g ORDER BY rank_no LIMIT 15
"""
)

DECLINING_PRODUCTS_SQL = (
    CLEAN_LINES_CTE
    + f"""
, p AS (
  SELECT stock_code, description,
    COALESCE(sum(line_revenue) FILTER (WHERE invoice_date >= TIMESTAMP '2022-12-01 00:00:00'
                                        AND invoice_date < TIMESTAMP '2024-01-01 00:00:00'), 0) AS period_1_revenue,
    COALESCE(sum(line_revenue) FILTER (WHERE invoice_date >= TIMESTAMP '2024-01-01 00:00:00'
                                        AND invoice_date <= TIMESTAMP '2024-12-31 00:00:00'), 0) AS period_2_revenue
  FROM clean WHERE {_PRODUCT} GROUP BY 1, 2
),
d AS (
  SELECT *, period_2_revenue - period_1_revenue AS absolute_decline,
         100.0 * (period_2_revenue - period_1_revenue) / NULLIF(period_1_revenue, 0) AS decline_percentage
  FROM p WHERE period_1_revenue >= 500 AND period_2_revenue < period_1_revenue
)
SELECT CAST(row_number() OVER (ORDER BY absolute_decline, {_PAIR_ORDER}) AS INTEGER) AS rank_no, *
FROM d ORDER BY rank_no LIMIT 10
"""
)

PRODUCT_CANCELLATION_VOLUME_SQL = (
    CLEAN_LINES_CTE
    + """
SELECT stock_code, description, -sum(quantity) AS volume_cancellations, sum(line_revenue) AS revenue_loss
FROM clean WHERE transaction_type = 'Cancellation' GROUP BY 1, 2
"""
)

PRODUCT_CANCELLATION_RATES_SQL = (
    CLEAN_LINES_CTE
    + f"""
, p AS (
  SELECT stock_code, description, count(*) AS total_transactions,
         count(*) FILTER (WHERE transaction_type = 'Cancellation') AS cancellation_count,
         COALESCE(abs(sum(quantity) FILTER (WHERE transaction_type = 'Cancellation')), 0) AS total_quantity_cancelled,
         COALESCE(sum(line_revenue) FILTER (WHERE transaction_type = 'Sale'), 0) AS gross_revenue_sales
  FROM clean WHERE regexp_matches(stock_code, '^[0-9]{{5}}') GROUP BY 1, 2
  HAVING count(*) >= 50
),
r AS (SELECT *, 100.0 * cancellation_count / total_transactions AS cancellation_rate_pct FROM p)
SELECT CAST(row_number() OVER (ORDER BY cancellation_rate_pct DESC, {_PAIR_ORDER}) AS INTEGER) AS rank_no, *
FROM r ORDER BY rank_no LIMIT 10
"""
)

COUNTRY_OVERVIEW_SQL = (
    CLEAN_LINES_CTE
    + f"""
, c AS (
  SELECT country, sum(line_revenue) AS revenue, count(DISTINCT customer_id) AS nb_customers,
         count(DISTINCT invoice_no) AS nb_invoices
  FROM clean WHERE {_PROD} GROUP BY 1
)
SELECT country, revenue, 100.0 * revenue / (SELECT sum(revenue) FROM c) AS pct_of_total_revenue,
       nb_customers, nb_invoices, CAST(revenue AS DOUBLE) / nb_invoices AS average_order_value
FROM c
"""
)

COUNTRY_MONTHLY_GROWTH_SQL = (
    CLEAN_LINES_CTE
    + f"""
, m AS (
  SELECT country, invoice_year, invoice_month, sum(line_revenue) AS current_revenue
  FROM clean WHERE {_PROD} GROUP BY 1, 2, 3
),
l AS (
  SELECT *, lag(current_revenue) OVER (PARTITION BY country
           ORDER BY invoice_year ASC NULLS FIRST, invoice_month ASC NULLS FIRST) AS previous_revenue
  FROM m
)
SELECT country, invoice_year, invoice_month, current_revenue, previous_revenue,
       100.0 * (current_revenue - previous_revenue) / previous_revenue AS growth_percentage
FROM l WHERE previous_revenue > 500
"""
)

MANY_CUSTOMERS_LOW_REVENUE_SQL = (
    CLEAN_LINES_CTE
    + f"""
, c AS (
  SELECT country, count(DISTINCT customer_id) AS nb_customers, sum(line_revenue) AS total_revenue,
         CAST(sum(line_revenue) AS DOUBLE) / count(DISTINCT customer_id) AS revenue_per_customer
  FROM clean WHERE {_PROD} GROUP BY 1
)
SELECT * FROM c
WHERE nb_customers > (SELECT avg(nb_customers) FROM c)
  AND revenue_per_customer < (SELECT avg(revenue_per_customer) FROM c)
"""
)

LOW_AND_FALLING_PRODUCTS_SQL = (
    CLEAN_LINES_CTE
    + """
, y AS (SELECT min(invoice_year) AS a, max(invoice_year) AS b FROM clean),
h AS (
  SELECT stock_code, coalesce(sum(quantity) FILTER (WHERE invoice_year = a), 0) AS first_half_qty,
         coalesce(sum(quantity) FILTER (WHERE invoice_year = b), 0) AS second_half_qty
  FROM clean, y WHERE transaction_type = 'Sale' GROUP BY 1
)
SELECT *, second_half_qty - first_half_qty AS trajectory FROM h
WHERE second_half_qty < 20 AND second_half_qty < first_half_qty
"""
)
