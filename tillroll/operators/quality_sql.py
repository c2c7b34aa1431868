"""Reference SQL (DuckDB dialect) for the data-quality audit reports."""

from .cleaning_sql import CLEAN_LINES_CTE

_CODE = "NULLIF(TRIM(UPPER(stock_code)), '')"
_CUSTOMER = r"TRY_CAST(regexp_extract(TRIM(customer_id), '^([0-9]+)(\.0)?$', 1) AS INTEGER)"

DATASET_PROFILE_SQL = f"""
SELECT count(*) AS total_rows,
       count(DISTINCT invoice_no) AS unique_invoices,
       count(DISTINCT {_CODE}) AS unique_products,
       count(DISTINCT {_CUSTOMER}) AS unique_customers,
       count(DISTINCT NULLIF(TRIM(country), '')) AS unique_countries,
       min(invoice_date) AS first_transaction,
       max(invoice_date) AS last_transaction
FROM retail_lines
"""

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       count(*) AS duplicate_count
FROM retail_lines
GROUP BY ALL
HAVING count(*) > 1
"""

DUPLICATE_SUMMARY_SQL = f"""
SELECT COALESCE(sum(duplicate_count), 0) AS rows_in_duplicate_groups,
       COALESCE(sum(duplicate_count - 1), 0) AS excess_duplicate_rows
FROM ({EXACT_DUPLICATE_GROUPS_SQL})
"""

DUPLICATE_BUSINESS_KEYS_SQL = f"""
SELECT invoice_no, {_CODE} AS stock_code, count(*) AS line_count
FROM retail_lines
WHERE {_CODE} IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 1
"""

QUANTITY_PRICE_ANOMALIES_SQL = """
SELECT count(*) FILTER (WHERE quantity < 0) AS negative_quantity_rows,
       COALESCE(sum(-CAST(quantity AS BIGINT)) FILTER (WHERE quantity < 0), 0) AS total_negative_units,
       count(*) FILTER (WHERE quantity = 0) AS zero_quantity_rows,
       count(*) FILTER (WHERE unit_price < 0) AS negative_price_rows,
       min(unit_price) FILTER (WHERE unit_price < 0) AS minimum_negative_price,
       count(*) FILTER (WHERE unit_price = 0) AS zero_price_rows,
       min(unit_price) AS min_price,
       avg(unit_price) AS avg_price,
       max(unit_price) AS max_price,
       count(*) FILTER (WHERE upper(left(invoice_no, 1)) = 'C') AS cancelled_lines,
       100.0 * count(*) FILTER (WHERE upper(left(invoice_no, 1)) = 'C') / count(*) AS cancellation_percentage,
       count(*) FILTER (WHERE quantity < 0 AND upper(left(invoice_no, 1)) = 'C') AS negative_cancelled_rows,
       count(*) FILTER (WHERE quantity < 0 AND upper(left(invoice_no, 1)) <> 'C') AS negative_not_cancelled_rows
FROM retail_lines
"""

CANCELLATION_CONSISTENCY_SQL = """
SELECT CASE
         WHEN upper(left(invoice_no, 1)) = 'C' AND quantity < 0 THEN 'Cancellation + Negative Quantity'
         WHEN upper(left(invoice_no, 1)) = 'C' AND quantity >= 0 THEN 'Cancellation + Non-negative Quantity'
         WHEN upper(left(invoice_no, 1)) <> 'C' AND quantity < 0 THEN 'Non-cancellation + Negative Quantity'
         ELSE 'Normal'
       END AS transaction_type,
       count(*) AS row_count
FROM retail_lines
GROUP BY 1
"""

COUNTRY_LINE_COUNTS_SQL = """
SELECT NULLIF(TRIM(country), '') AS country, count(*) AS row_count FROM retail_lines GROUP BY 1
"""

DESCRIPTION_LENGTH_STATS_SQL = """
SELECT min(length(description)) AS min_length, max(length(description)) AS max_length,
       avg(length(description)) AS avg_length
FROM retail_lines WHERE description IS NOT NULL
"""

TOP_REVENUE_LINES_SQL = """
SELECT invoice_no, stock_code, description, quantity, unit_price, quantity * unit_price AS line_revenue
FROM retail_lines
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
ORDER BY line_revenue DESC, invoice_no ASC NULLS FIRST, stock_code ASC NULLS FIRST, description ASC NULLS FIRST
LIMIT 50
"""

QUANTITY_PRICE_QUARTILES_SQL = """
WITH q AS (SELECT CAST(quantity AS DOUBLE) AS v FROM retail_lines WHERE quantity > 0),
p AS (SELECT CAST(unit_price AS DOUBLE) AS v FROM retail_lines WHERE unit_price > 0),
qr AS (SELECT v, row_number() OVER (ORDER BY v) AS rn, count(*) OVER () AS n FROM q),
pr AS (SELECT v, row_number() OVER (ORDER BY v) AS rn, count(*) OVER () AS n FROM p)
SELECT 'quantity' AS measure,
       min(v) FILTER (WHERE rn = ceil(0.25 * n)) AS q1,
       min(v) FILTER (WHERE rn = ceil(0.5 * n)) AS median,
       min(v) FILTER (WHERE rn = ceil(0.75 * n)) AS q3
FROM qr
UNION ALL
SELECT 'unit_price',
       min(v) FILTER (WHERE rn = ceil(0.25 * n)),
       min(v) FILTER (WHERE rn = ceil(0.5 * n)),
       min(v) FILTER (WHERE rn = ceil(0.75 * n))
FROM pr
"""

CUSTOMER_DISTRIBUTION_SQL = f"""
SELECT {_CUSTOMER} AS customer_id, count(DISTINCT invoice_no) AS invoice_count, count(*) AS line_count,
       sum(quantity * unit_price) AS revenue
FROM retail_lines
WHERE {_CUSTOMER} IS NOT NULL
GROUP BY 1
"""

CODES_WITHOUT_DESCRIPTION_SQL = f"""
SELECT {_CODE} AS stock_code, count(*) AS occurrences
FROM retail_lines
WHERE NULLIF(TRIM(description), '') IS NULL
GROUP BY 1
"""

NONPOSITIVE_QUANTITY_LINES_SQL = """
SELECT *, CASE WHEN quantity < 0 THEN 'negative' ELSE 'zero' END AS quantity_sign
FROM retail_lines WHERE quantity <= 0
"""

QUALITY_AUDIT_SCORECARD_SQL = """
WITH c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE NULLIF(TRIM(customer_id), '') IS NULL) AS "Missing customer_id",
    count(*) FILTER (WHERE NULLIF(TRIM(description), '') IS NULL) AS "Missing Description",
    count(*) FILTER (WHERE quantity < 0) AS "Negative Quantity",
    count(*) FILTER (WHERE quantity = 0) AS "Zero Quantity",
    count(*) FILTER (WHERE unit_price = 0) AS "Zero UnitPrice",
    count(*) FILTER (WHERE unit_price < 0) AS "Negative UnitPrice",
    count(*) FILTER (WHERE upper(left(invoice_no, 1)) = 'C') AS "Cancellation Invoice"
  FROM retail_lines
)
SELECT issue, affected_rows, 100.0 * affected_rows / total AS affected_pct
FROM c UNPIVOT (affected_rows FOR issue IN ("Missing customer_id", "Missing Description", "Negative Quantity",
  "Zero Quantity", "Zero UnitPrice", "Negative UnitPrice", "Cancellation Invoice"))
"""

MISSING_VALUE_AUDIT_SQL = """
WITH c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE NULLIF(TRIM(invoice_no), '') IS NULL) AS invoice_no,
    count(*) FILTER (WHERE NULLIF(TRIM(stock_code), '') IS NULL) AS stock_code,
    count(*) FILTER (WHERE NULLIF(TRIM(description), '') IS NULL) AS description,
    count(*) FILTER (WHERE quantity IS NULL) AS quantity,
    count(*) FILTER (WHERE invoice_date IS NULL) AS invoice_date,
    count(*) FILTER (WHERE unit_price IS NULL) AS unit_price,
    count(*) FILTER (WHERE NULLIF(TRIM(customer_id), '') IS NULL) AS customer_id,
    count(*) FILTER (WHERE NULLIF(TRIM(country), '') IS NULL) AS country
  FROM retail_lines
)
SELECT column_name, null_values, 100.0 * null_values / total AS null_percentage
FROM c UNPIVOT (null_values FOR column_name IN (invoice_no, stock_code, description, quantity, invoice_date,
  unit_price, customer_id, country))
"""

CODES_WITH_MANY_DESCRIPTIONS_SQL = (
    CLEAN_LINES_CTE
    + """
SELECT stock_code, count(DISTINCT description) AS description_count
FROM clean WHERE stock_code IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT description) >= 2
"""
)

INCONSISTENT_DESCRIPTIONS_SQL = (
    CLEAN_LINES_CTE
    + """
, many AS (
  SELECT stock_code FROM clean WHERE stock_code IS NOT NULL
  GROUP BY 1 HAVING count(DISTINCT description) >= 2
)
SELECT stock_code, description, count(*) AS occurrences
FROM clean
WHERE description IS NOT NULL AND stock_code IN (SELECT stock_code FROM many)
GROUP BY 1, 2
"""
)

CUSTOMERS_WITH_MANY_COUNTRIES_SQL = (
    CLEAN_LINES_CTE
    + """
SELECT customer_id, count(DISTINCT country) AS country_count
FROM clean WHERE customer_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT country) >= 2
"""
)

DESCRIPTION_FREQUENCY_SQL = (
    CLEAN_LINES_CTE
    + """
SELECT description, count(*) AS occurrences FROM clean WHERE description IS NOT NULL GROUP BY 1
"""
)
