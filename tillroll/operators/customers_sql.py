"""Reference SQL (DuckDB dialect) for customer, lifetime value, RFM, cohort and churn reports."""

from .cleaning_sql import CLEAN_LINES_CTE

_PROD = "transaction_type = 'Sale' AND customer_id IS NOT NULL AND regexp_matches(stock_code, '^[0-9]{5}')"
_CUST_SALE = "transaction_type = 'Sale' AND customer_id IS NOT NULL"

# Whole months from a to b: month difference, minus one when b's (day, time) is before a's.
_MONTHS = (
    "((year({b}) * 12 + month({b})) - (year({a}) * 12 + month({a}))"
    " - CASE WHEN strftime({b}, '%d %H:%M:%S.%f') < strftime({a}, '%d %H:%M:%S.%f') THEN 1 ELSE 0 END)"
)

REPEAT_RATE_SQL = (
    CLEAN_LINES_CTE
    + f"""
, c AS (SELECT customer_id, count(DISTINCT invoice_no) AS n FROM clean WHERE {_PROD} GROUP BY 1)
SELECT count(*) FILTER (WHERE n > 1) AS nb_repeat_customers, count(*) AS total_customers,
       100.0 * count(*) FILTER (WHERE n > 1) / count(*) AS repeat_purchase_rate_pct
FROM c
"""
)

NEW_VS_RETURNING_SQL = (
    CLEAN_LINES_CTE
    + f"""
, l AS (SELECT * FROM clean WHERE {_PROD} AND invoice_date IS NOT NULL),
f AS (SELECT customer_id, strftime(min(invoice_date), '%Y-%m') AS first_month FROM l GROUP BY 1),
a AS (SELECT DISTINCT strftime(invoice_date, '%Y-%m') AS current_month, customer_id FROM l)
SELECT current_month, count(*) AS total_active_customers,
       count(*) FILTER (WHERE current_month = first_month) AS nb_new_customers,
       count(*) FILTER (WHERE current_month <> first_month) AS nb_returning_customers,
       100.0 * count(*) FILTER (WHERE current_month = first_month) / count(*) AS pct_new_customers,
       100.0 * count(*) FILTER (WHERE current_month <> first_month) / count(*) AS pct_returning_customers
FROM a JOIN f USING (customer_id) GROUP BY 1
"""
)

TOP_AVG_INVOICE_SQL = (
    CLEAN_LINES_CTE
    + f"""
, c AS (
  SELECT customer_id, count(DISTINCT invoice_no) AS total_invoices, sum(line_revenue) AS total_spent,
         CAST(sum(line_revenue) AS DOUBLE) / count(DISTINCT invoice_no) AS average_invoice_value
  FROM clean WHERE {_PROD} GROUP BY 1 HAVING count(DISTINCT invoice_no) >= 5
)
SELECT CAST(row_number() OVER (ORDER BY average_invoice_value DESC NULLS LAST, customer_id) AS INTEGER) AS rank_no, *
FROM c ORDER BY rank_no LIMIT 10
"""
)

TOP_LIFETIME_REVENUE_SQL = (
    CLEAN_LINES_CTE
    + f"""
, c AS (
  SELECT customer_id, count(DISTINCT invoice_no) AS total_orders, sum(quantity) AS total_items_purchased,
         sum(line_revenue) AS lifetime_revenue
  FROM clean WHERE {_PROD} GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY lifetime_revenue DESC NULLS LAST, customer_id) AS INTEGER) AS rank_no, *
FROM c ORDER BY rank_no LIMIT 10
"""
)

_CUSTOMER_REVENUE = f"""
, cr AS (SELECT customer_id, sum(line_revenue) AS customer_revenue FROM clean WHERE {_PROD} GROUP BY 1)
"""

CUSTOMERS_TO_HALF_REVENUE_SQL = (
    CLEAN_LINES_CTE
    + _CUSTOMER_REVENUE
    + """
, r AS (
  SELECT *, 100.0 * sum(customer_revenue) OVER (ORDER BY customer_revenue DESC NULLS LAST
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / (SELECT sum(customer_revenue) FROM cr)
              AS cumulative_revenue_pct
  FROM cr
)
SELECT customer_id, customer_revenue, cumulative_revenue_pct FROM r
WHERE cumulative_revenue_pct - 100.0 * customer_revenue / (SELECT sum(customer_revenue) FROM cr) < 50
"""
)

TOP_CUSTOMERS_PCT_SQL = (
    CLEAN_LINES_CTE
    + _CUSTOMER_REVENUE
    + """
SELECT customer_id, customer_revenue FROM (
  SELECT *, percent_rank() OVER (ORDER BY customer_revenue DESC NULLS LAST) AS pr FROM cr)
WHERE pr <= 0.05
"""
)

REVENUE_CONCENTRATION_SQL = (
    CLEAN_LINES_CTE
    + _CUSTOMER_REVENUE
    + """
, t AS (SELECT sum(customer_revenue) AS top_10_revenue FROM (
          SELECT customer_revenue FROM cr ORDER BY customer_revenue DESC NULLS LAST LIMIT 10)),
g AS (SELECT sum(customer_revenue) AS global_revenue FROM cr)
SELECT top_10_revenue, global_revenue, 100.0 * top_10_revenue / global_revenue AS pct_concentration_top_10
FROM t, g
"""
)

CUSTOMER_LIFETIME_SQL = (
    CLEAN_LINES_CTE
    + f"""
, s AS (
  SELECT customer_id, min(invoice_date) AS first_purchase_date, max(invoice_date) AS last_purchase_date
  FROM clean WHERE {_PROD} AND invoice_date IS NOT NULL GROUP BY 1
),
m AS (SELECT *, {_MONTHS.format(a='first_purchase_date', b='last_purchase_date')} AS months FROM s)
SELECT customer_id, first_purchase_date, last_purchase_date,
       CAST(months // 12 AS VARCHAR) || ' ans, ' || CAST(months % 12 AS VARCHAR) || ' mois, '
         || CAST(date_diff('day', CAST(CAST(first_purchase_date AS DATE) + to_months(months) AS DATE),
                           CAST(last_purchase_date AS DATE)) AS VARCHAR) || ' jours' AS customer_lifetime,
       CAST(date_diff('day', CAST(first_purchase_date AS DATE), CAST(last_purchase_date AS DATE)) AS INTEGER)
         AS lifetime_days
FROM m
"""
)

PURCHASE_FREQUENCY_SQL = (
    CLEAN_LINES_CTE
    + f"""
, c AS (
  SELECT customer_id, count(DISTINCT invoice_no) AS total_orders,
         CAST(date_diff('day', CAST(min(invoice_date) AS DATE), CAST(max(invoice_date) AS DATE)) AS INTEGER)
           AS active_days_span
  FROM clean WHERE {_PROD} GROUP BY 1
)
SELECT *, CASE WHEN total_orders <= 1 THEN 'One-time buyer'
               ELSE CAST(round(CAST(active_days_span AS DECIMAL(20,0)) / (total_orders - 1), 1) AS DECIMAL(21,1))::VARCHAR
          END AS purchase_interval_days
FROM c
"""
)

PURCHASE_GAPS_SQL = (
    CLEAN_LINES_CTE
    + f"""
, inv AS (
  SELECT customer_id, invoice_no, min(invoice_date) AS t
  FROM clean WHERE {_CUST_SALE} GROUP BY 1, 2 HAVING min(invoice_date) IS NOT NULL
),
g AS (
  SELECT customer_id,
         date_diff('day', CAST(lag(t) OVER (PARTITION BY customer_id ORDER BY t, invoice_no) AS DATE), CAST(t AS DATE)) AS gap
  FROM inv
)
SELECT customer_id, avg(gap) AS avg_days_between_purchases, CAST(max(gap) AS INTEGER) AS max_days_between_purchases
FROM g WHERE gap IS NOT NULL GROUP BY 1
"""
)

LONGEST_WEEKLY_STREAK_SQL = (
    CLEAN_LINES_CTE
    + f"""
, w AS (
  SELECT DISTINCT customer_id, isoyear(invoice_date) * 100 + week(invoice_date) AS yw
  FROM clean WHERE {_CUST_SALE} AND invoice_date IS NOT NULL
),
i AS (SELECT customer_id, yw - dense_rank() OVER (PARTITION BY customer_id ORDER BY yw) AS island FROM w),
s AS (SELECT customer_id, max(n) AS longest_weekly_streak FROM (
        SELECT customer_id, island, count(*) AS n FROM i GROUP BY 1, 2) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY longest_weekly_streak DESC, customer_id) AS INTEGER) AS rank_no, *
FROM s ORDER BY rank_no LIMIT 10
"""
)

PRODUCT_VARIETY_SQL = (
    CLEAN_LINES_CTE
    + f"""
SELECT customer_id, count(DISTINCT stock_code) AS unique_products, sum(quantity) AS total_units,
       count(DISTINCT invoice_no) AS total_orders
FROM clean WHERE {_CUST_SALE} GROUP BY 1
"""
)

_CLV = f"""
, pc AS (
  SELECT customer_id, count(DISTINCT invoice_no) AS total_orders, sum(line_revenue) AS revenue,
         date_diff('day', CAST(min(invoice_date) AS DATE), CAST(max(invoice_date) AS DATE)) AS days,
         max(country) AS country
  FROM clean WHERE {_PROD} GROUP BY 1
),
clv AS (
  SELECT customer_id, total_orders, revenue, country,
         CAST(revenue AS DOUBLE) / total_orders AS average_order_value,
         CASE WHEN days <> 0 THEN total_orders / (days / 365.0) END AS annual_purchase_frequency,
         (SELECT avg(days) FILTER (WHERE total_orders > 1) FROM pc) / 365.0 AS expected_lifetime_years
  FROM pc
),
clv2 AS (
  SELECT *, average_order_value * annual_purchase_frequency * expected_lifetime_years AS estimated_clv FROM clv
)
"""

CLV_BY_CUSTOMER_SQL = (
    CLEAN_LINES_CTE
    + _CLV
    + """
SELECT customer_id, total_orders, average_order_value, annual_purchase_frequency, expected_lifetime_years,
       estimated_clv
FROM clv2
"""
)

CLV_QUINTILES_SQL = (
    CLEAN_LINES_CTE
    + _CLV
    + """
, t AS (SELECT *, ntile(5) OVER (ORDER BY estimated_clv, customer_id) AS clv_quintile
        FROM clv2 WHERE estimated_clv IS NOT NULL)
SELECT CAST(clv_quintile AS INTEGER) AS clv_quintile, count(*) AS customers, min(estimated_clv) AS min_clv,
       max(estimated_clv) AS max_clv, avg(estimated_clv) AS avg_clv
FROM t GROUP BY 1
"""
)

HIGH_CLV_REVENUE_SHARE_SQL = (
    CLEAN_LINES_CTE
    + _CLV
    + """
, t AS (SELECT *, ntile(5) OVER (ORDER BY estimated_clv DESC, customer_id) AS q
        FROM clv2 WHERE estimated_clv IS NOT NULL)
SELECT 100.0 * sum(revenue) FILTER (WHERE q = 1) / sum(revenue) AS revenue_from_high_clv_customers_pct FROM t
"""
)

CLV_BY_COUNTRY_SQL = (
    CLEAN_LINES_CTE
    + _CLV
    + """
SELECT country, count(*) AS customers, avg(estimated_clv) AS average_clv
FROM clv2 WHERE country IS NOT NULL AND estimated_clv IS NOT NULL
GROUP BY 1 HAVING count(*) >= 10
"""
)

_REF_DAY = "(SELECT CAST(max(invoice_date) AS DATE) + 1 FROM clean)"

RFM_RECENCY_SQL = (
    CLEAN_LINES_CTE
    + f"""
SELECT customer_id, count(DISTINCT invoice_no) AS number_orders, CAST(max(invoice_date) AS DATE) AS last_purchase_date,
       CAST(date_diff('day', CAST(max(invoice_date) AS DATE), {_REF_DAY}) AS INTEGER) AS recency_days
FROM clean WHERE {_CUST_SALE} GROUP BY 1 HAVING count(DISTINCT invoice_no) > 1
"""
)

RFM_FREQUENCY_SQL = (
    CLEAN_LINES_CTE
    + f"""
SELECT customer_id, count(DISTINCT invoice_no) AS frequency, CAST(min(invoice_date) AS DATE) AS first_order,
       CAST(max(invoice_date) AS DATE) AS last_order,
       CASE WHEN count(DISTINCT invoice_no) > 1 THEN
         date_diff('day', CAST(min(invoice_date) AS DATE), CAST(max(invoice_date) AS DATE)) * 1.0
           / (count(DISTINCT invoice_no) - 1) END AS average_interval_days
FROM clean WHERE {_CUST_SALE} GROUP BY 1
"""
)

RFM_MONETARY_SQL = (
    CLEAN_LINES_CTE
    + f"""
, l AS (SELECT *, avg(line_revenue) OVER (PARTITION BY invoice_no) AS inv_avg FROM clean WHERE {_PROD})
SELECT customer_id, sum(line_revenue) AS monetary_value, count(*) AS number_of_lines,
       avg(inv_avg) AS avg_revenue_per_invoice
FROM l GROUP BY 1
"""
)

_RFM = f"""
, v AS (
  SELECT customer_id,
         CAST(date_diff('day', CAST(max(invoice_date) AS DATE), {_REF_DAY}) AS INTEGER) AS recency_days,
         count(DISTINCT invoice_no) AS frequency, sum(line_revenue) AS monetary_value
  FROM clean WHERE {_PROD} GROUP BY 1
),
s AS (
  SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS LAST, customer_id) AS INTEGER) AS r_score,
            CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
            CAST(ntile(5) OVER (ORDER BY monetary_value NULLS FIRST, customer_id) AS INTEGER) AS m_score
  FROM v
),
seg AS (
  SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_combined_score,
    CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
         WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Loyal'
         WHEN r_score >= 3 AND f_score <= 3 THEN 'Potential Loyalists'
         WHEN r_score <= 2 AND f_score >= 3 AND m_score >= 3 THEN 'At Risk'
         WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Hibernating'
         ELSE 'Other' END AS rfm_segment
  FROM s
)
"""

RFM_SEGMENTS_SQL = CLEAN_LINES_CTE + _RFM + "SELECT * FROM seg"

RFM_SEGMENT_REVENUE_SQL = (
    CLEAN_LINES_CTE
    + _RFM
    + f"""
SELECT rfm_segment, count(*) AS number_of_customers, sum(monetary_value) AS total_revenue,
       avg(monetary_value) AS average_revenue_per_customer,
       100.0 * sum(monetary_value) / (SELECT sum(line_revenue) FROM clean WHERE {_PROD}) AS revenue_percentage
FROM seg GROUP BY 1
"""
)

COHORT_SIZES_SQL = (
    CLEAN_LINES_CTE
    + f"""
SELECT cohort_month, count(*) AS customers_acquired FROM (
  SELECT customer_id, strftime(min(invoice_date), '%Y-%m') AS cohort_month
  FROM clean WHERE {_CUST_SALE} AND invoice_date IS NOT NULL GROUP BY 1)
GROUP BY 1
"""
)

_COHORTS = """
, l AS (SELECT * FROM clean WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
c AS (SELECT customer_id, min(invoice_date) AS first FROM l GROUP BY 1),
sizes AS (SELECT strftime(first, '%Y-%m') AS cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
act AS (
  SELECT strftime(c.first, '%Y-%m') AS cohort_month,
         CAST((year(l.invoice_date) * 12 + month(l.invoice_date)) - (year(c.first) * 12 + month(c.first)) AS INTEGER)
           AS month_number,
         l.customer_id, l.line_revenue
  FROM l JOIN c USING (customer_id)
)
"""

COHORT_RETENTION_SQL = (
    CLEAN_LINES_CTE
    + _COHORTS
    + """
, r AS (SELECT cohort_month, month_number, count(DISTINCT customer_id) AS active_customers FROM act GROUP BY 1, 2)
SELECT r.cohort_month, r.month_number, s.cohort_size, r.active_customers,
       100.0 * r.active_customers / s.cohort_size AS retention_rate
FROM r JOIN sizes s USING (cohort_month)
"""
)

EARLY_RETENTION_SQL = (
    CLEAN_LINES_CTE
    + _COHORTS
    + """
, r AS (SELECT cohort_month, month_number, count(DISTINCT customer_id) AS active_customers FROM act GROUP BY 1, 2)
SELECT s.cohort_month, s.cohort_size,
       avg(100.0 * r.active_customers / s.cohort_size) FILTER (WHERE r.month_number BETWEEN 1 AND 4)
         AS avg_early_retention
FROM sizes s JOIN r USING (cohort_month) GROUP BY 1, 2
"""
)

COHORT_REVENUE_SQL = (
    CLEAN_LINES_CTE
    + """
, c AS (SELECT customer_id, strftime(min(invoice_date), '%Y-%m') AS cohort_month
        FROM clean WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1),
r AS (SELECT customer_id, sum(line_revenue) AS rev FROM clean WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT cohort_month, count(*) AS cohort_size, sum(rev) AS total_lifetime_revenue,
       CAST(sum(rev) AS DOUBLE) / count(*) AS revenue_per_customer
FROM c JOIN r USING (customer_id) GROUP BY 1
"""
)

COHORT_CUMULATIVE_REVENUE_SQL = (
    CLEAN_LINES_CTE
    + _COHORTS
    + """
, m AS (SELECT cohort_month, month_number, sum(line_revenue) AS monthly_rev FROM act GROUP BY 1, 2),
cum AS (SELECT *, sum(monthly_rev) OVER (PARTITION BY cohort_month ORDER BY month_number) AS cumulative_revenue FROM m)
SELECT cohort_month, month_number, monthly_rev, cumulative_revenue,
       CAST(cumulative_revenue AS DOUBLE) / cohort_size AS cumulative_revenue_per_user
FROM cum JOIN sizes USING (cohort_month)
"""
)

_ACTIVITY = f"""
, p AS (SELECT * FROM clean WHERE {_PROD}),
a AS (
  SELECT customer_id, max(invoice_date) AS last_purchase_date, count(DISTINCT invoice_no) AS frequency,
         sum(line_revenue) AS total_revenue,
         CAST(extract(day FROM (SELECT max(invoice_date) FROM p) - max(invoice_date)) AS INTEGER) AS days_inactive
  FROM p GROUP BY 1
)
"""

INACTIVE_CUSTOMERS_SQL = (
    CLEAN_LINES_CTE + _ACTIVITY + "SELECT customer_id, last_purchase_date, days_inactive FROM a WHERE days_inactive > 30"
)

CHURNED_CUSTOMERS_SQL = (
    CLEAN_LINES_CTE + _ACTIVITY + "SELECT customer_id, last_purchase_date, days_inactive FROM a WHERE days_inactive > 90"
)

CHURN_RATE_SQL = (
    CLEAN_LINES_CTE
    + _ACTIVITY
    + """
SELECT count(*) AS total_customers, count(*) FILTER (WHERE days_inactive > 90) AS churned_customers,
       100.0 * count(*) FILTER (WHERE days_inactive > 90) / count(*) AS churn_rate_pct
FROM a
"""
)

HIGH_VALUE_AT_RISK_SQL = (
    CLEAN_LINES_CTE
    + _ACTIVITY
    + """
SELECT customer_id, total_revenue, days_inactive FROM a
WHERE total_revenue >= 5000 AND days_inactive BETWEEN 60 AND 180
"""
)

CHURNED_REVENUE_SQL = (
    CLEAN_LINES_CTE
    + _ACTIVITY
    + """
SELECT sum(line_revenue) AS total_lost_revenue FROM clean
WHERE customer_id IN (SELECT customer_id FROM a WHERE days_inactive > 90)
"""
)

CHURN_RISK_BY_RFM_SQL = (
    CLEAN_LINES_CTE
    + _ACTIVITY
    + """
, s AS (
  SELECT *, CAST(ntile(5) OVER (ORDER BY days_inactive DESC, customer_id) AS INTEGER) AS r_score,
            CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
            CAST(ntile(5) OVER (ORDER BY total_revenue NULLS FIRST, customer_id) AS INTEGER) AS m_score
  FROM a
)
SELECT r_score, f_score, m_score, count(*) AS customer_count,
       count(*) FILTER (WHERE days_inactive > 90) AS churned_count,
       100.0 * count(*) FILTER (WHERE days_inactive > 90) / count(*) AS segment_churn_risk_pct
FROM s GROUP BY 1, 2, 3
"""
)

WEEKLY_STREAK_ACROSS_YEARS_SQL = (
    CLEAN_LINES_CTE
    + """
, w AS (
  SELECT DISTINCT customer_id, date_trunc('week', invoice_date) AS week FROM clean
  WHERE transaction_type = 'Sale' AND customer_id IS NOT NULL AND invoice_date IS NOT NULL
),
r AS (SELECT customer_id, week - to_days(CAST(7 * row_number() OVER (PARTITION BY customer_id ORDER BY week) AS INTEGER)) AS run FROM w),
n AS (SELECT customer_id, run, count(*) AS weeks FROM r GROUP BY 1, 2)
SELECT customer_id, max(weeks) AS longest_weekly_streak FROM n GROUP BY 1
"""
)
