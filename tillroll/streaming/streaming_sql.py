"""Reference SQL (DuckDB dialect) for the streaming jobs' final tables.

However the input is split into batches, the final tables equal these
whole-input results.
"""

from ..operators.cleaning_sql import BUILD_CLEAN_LINES_SQL, CLEAN_LINES_CTE, LOAD_CSV_LINES_SQL

INCREMENTAL_CLEAN_MERGE_SQL = BUILD_CLEAN_LINES_SQL

STREAM_CSV_INGEST_SQL = LOAD_CSV_LINES_SQL

STREAMING_DAILY_REVENUE_SQL = (
    CLEAN_LINES_CTE
    + """
SELECT CAST(invoice_date AS DATE) AS revenue_date, sum(line_revenue) AS daily_rev, count(*) AS sale_lines,
       count(DISTINCT invoice_no) AS invoices
FROM clean WHERE transaction_type = 'Sale' AND invoice_date IS NOT NULL GROUP BY 1
"""
)

CUSTOMER_SUMMARY_UPSERT_SQL = (
    CLEAN_LINES_CTE
    + """
SELECT customer_id,
       min(invoice_date) FILTER (WHERE transaction_type = 'Sale') AS first_purchase,
       max(invoice_date) FILTER (WHERE transaction_type = 'Sale') AS last_purchase,
       count(DISTINCT invoice_no) FILTER (WHERE transaction_type = 'Sale') AS sale_invoices,
       sum(line_revenue) AS net_revenue,
       count(*) FILTER (WHERE transaction_type = 'Cancellation') AS cancelled_lines,
       arg_max(country, (COALESCE(invoice_date, TIMESTAMP '0001-01-01 00:00:00'), country))
         FILTER (WHERE country IS NOT NULL) AS last_country
FROM clean WHERE customer_id IS NOT NULL GROUP BY 1
"""
)
