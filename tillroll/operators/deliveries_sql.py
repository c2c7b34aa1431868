"""DuckDB SQL that states what the delivery reports return; the tests compare it with the Spark jobs."""

_STANDARD = r"""
WITH l AS (
  SELECT invoice_no, NULLIF(TRIM(UPPER(stock_code)), '') AS stock_code, NULLIF(TRIM(description), '') AS description,
         quantity, invoice_date, unit_price,
         TRY_CAST(regexp_extract(TRIM(customer_id), '^([0-9]+)(\.0)?$', 1) AS INTEGER) AS customer_id,
         NULLIF(TRIM(country), '') AS country, source_file, loaded_at
  FROM retail_lines
)
"""
_LINE = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"

DELIVERY_AUDIT_SQL = (
    _STANDARD
    + f"""
, n AS (
  SELECT *, first_value(source_file) OVER w AS first_file, row_number() OVER w AS copy
  FROM l WINDOW w AS (PARTITION BY {_LINE} ORDER BY loaded_at, source_file)
)
SELECT source_file, count(*) AS delivered_lines, count(*) FILTER (WHERE copy = 1) AS new_lines,
       count(*) FILTER (WHERE source_file <> first_file) AS redelivered_lines,
       count(*) FILTER (WHERE source_file = first_file AND copy > 1) AS repeated_lines,
       count(*) FILTER (WHERE copy = 1 AND date_trunc('month', invoice_date) < date_trunc('month', loaded_at AT TIME ZONE 'UTC'))
         AS late_lines
FROM n GROUP BY 1
"""
)

# The clean table is stated twice: from what was known at each month's close, and from everything.
MONTH_CLOSE_RESTATEMENT_SQL = (
    _STANDARD
    + f"""
, s AS (
  SELECT *, date_trunc('month', invoice_date) + INTERVAL 1 MONTH AS closed
  FROM l WHERE NOT coalesce(quantity <= 0, false) AND NOT coalesce(unit_price <= 0, false) AND invoice_date IS NOT NULL
),
r AS (SELECT invoice_no, NULLIF(TRIM(UPPER(stock_code)), '') AS stock_code, requested_at AT TIME ZONE 'UTC' AS requested FROM line_removals),
early AS (
  SELECT DISTINCT {_LINE} FROM s WHERE loaded_at AT TIME ZONE 'UTC' < closed
    AND NOT EXISTS (SELECT 1 FROM r WHERE r.invoice_no = s.invoice_no AND r.stock_code = s.stock_code AND requested < closed)
),
late AS (
  SELECT DISTINCT {_LINE} FROM s
  WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.invoice_no = s.invoice_no AND r.stock_code = s.stock_code)
),
m AS (
  SELECT year(invoice_date) AS invoice_year, month(invoice_date) AS invoice_month,
         coalesce(sum(quantity * unit_price) FILTER (WHERE at_close), 0) AS revenue_at_close,
         coalesce(sum(quantity * unit_price) FILTER (WHERE NOT at_close), 0) AS revenue_final
  FROM (SELECT *, true AS at_close FROM early UNION ALL SELECT *, false FROM late) GROUP BY 1, 2
)
SELECT *, revenue_final - revenue_at_close AS restated_revenue,
       100.0 * (revenue_final - revenue_at_close) / NULLIF(revenue_at_close, 0) AS restated_pct
FROM m
"""
)
