"""Reference SQL (DuckDB dialect) for the clean line table and the raw-line checks.

Each constant states what a report returns, over the delivered tables
registered as views under their own names (``retail_lines``,
``line_removals``, ``retail_csv_text``). The test suite runs them in DuckDB
and compares with the Spark jobs. ``CLEAN_LINES_CTE`` opens a ``WITH`` list
ending in the ``clean`` relation; report SQL appends to it.
"""

CLEAN_LINES_CTE = r"""
WITH std AS (
  SELECT DISTINCT
    invoice_no,
    NULLIF(TRIM(UPPER(stock_code)), '') AS stock_code,
    NULLIF(TRIM(description), '') AS description,
    quantity,
    invoice_date,
    unit_price,
    TRY_CAST(regexp_extract(TRIM(customer_id), '^([0-9]+)(\.0)?$', 1) AS INTEGER) AS customer_id,
    NULLIF(TRIM(country), '') AS country
  FROM retail_lines
),
kept AS (
  SELECT s.* FROM std s
  WHERE NOT EXISTS (
    SELECT 1 FROM line_removals r
    WHERE r.invoice_no = s.invoice_no AND NULLIF(TRIM(UPPER(r.stock_code)), '') = s.stock_code
  )
),
clean AS (
  SELECT *,
    TRY_CAST(quantity * unit_price AS DECIMAL(14,2)) AS line_revenue,
    year(invoice_date) AS invoice_year,
    month(invoice_date) AS invoice_month,
    monthname(invoice_date) AS invoice_month_name,
    quarter(invoice_date) AS invoice_quarter,
    CAST(strftime(invoice_date, '%U') AS INTEGER) AS invoice_week,
    day(invoice_date) AS invoice_day,
    dayname(invoice_date) AS invoice_day_name,
    hour(invoice_date) AS invoice_hour,
    dayofweek(invoice_date) IN (0, 6) AS is_weekend,
    CASE
      WHEN upper(left(invoice_no, 1)) = 'C' AND quantity < 0 THEN 'Cancellation'
      WHEN quantity < 0 THEN 'Negative Quantity'
      WHEN quantity = 0 THEN 'Zero Quantity'
      WHEN unit_price <= 0 THEN 'Invalid Price'
      ELSE 'Sale'
    END AS transaction_type
  FROM kept
)
"""

BUILD_CLEAN_LINES_SQL = CLEAN_LINES_CTE + "SELECT * FROM clean"

CLEAN_ROW_COUNTS_SQL = (
    CLEAN_LINES_CTE
    + """
SELECT (SELECT count(*) FROM retail_lines) AS raw_rows,
       (SELECT count(*) FROM std) AS distinct_rows,
       (SELECT count(*) FROM clean) AS clean_rows,
       (SELECT count(*) FROM retail_lines) - (SELECT count(*) FROM clean) AS rows_removed
"""
)

APPLY_LINE_REMOVALS_SQL = (
    CLEAN_LINES_CTE
    + """
SELECT r.request_id, r.invoice_no, r.stock_code,
       (SELECT count(*) FROM std s
         WHERE s.invoice_no = r.invoice_no AND s.stock_code = NULLIF(TRIM(UPPER(r.stock_code)), '')) AS lines_removed
FROM line_removals r
"""
)

MISCLASSIFIED_SALE_LINES_SQL = (
    CLEAN_LINES_CTE
    + """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       line_revenue, transaction_type
FROM clean
WHERE transaction_type = 'Sale'
  AND (quantity <= 0 OR unit_price <= 0 OR upper(left(invoice_no, 1)) = 'C')
"""
)

VALIDATE_CLEAN_LINES_SQL = (
    CLEAN_LINES_CTE
    + """
, c AS (
  SELECT
    (SELECT count(*) FROM clean) - (SELECT count(*) FROM (SELECT DISTINCT invoice_no, stock_code, description,
        quantity, invoice_date, unit_price, customer_id, country FROM clean)) AS remaining_duplicates,
    count(*) FILTER (WHERE invoice_no IS NULL) AS missing_invoice,
    count(*) FILTER (WHERE stock_code IS NULL) AS missing_stock_code,
    count(*) FILTER (WHERE quantity IS NULL) AS missing_quantity,
    count(*) FILTER (WHERE invoice_date IS NULL) AS missing_date,
    count(*) FILTER (WHERE unit_price IS NULL) AS missing_price,
    count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer,
    count(*) FILTER (WHERE TRIM(invoice_no) = '') AS empty_invoice,
    count(*) FILTER (WHERE TRIM(stock_code) = '') AS empty_stock_code,
    count(*) FILTER (WHERE TRIM(description) = '') AS empty_description,
    count(*) FILTER (WHERE TRIM(country) = '') AS empty_country,
    count(*) FILTER (WHERE transaction_type = 'Sale'
        AND (quantity <= 0 OR unit_price <= 0 OR upper(left(invoice_no, 1)) = 'C')) AS misclassified_sales,
    count(*) FILTER (WHERE transaction_type = 'Cancellation'
        AND (upper(left(invoice_no, 1)) <> 'C' OR quantity >= 0)) AS misclassified_cancellations,
    count(*) FILTER (WHERE transaction_type = 'Negative Quantity' AND quantity >= 0) AS misclassified_negative,
    count(*) FILTER (WHERE transaction_type = 'Zero Quantity' AND quantity <> 0) AS misclassified_zero,
    count(*) FILTER (WHERE transaction_type = 'Invalid Price' AND unit_price > 0) AS misclassified_price,
    count(*) FILTER (WHERE line_revenue <> quantity * unit_price) AS revenue_mismatch,
    count(*) FILTER (WHERE line_revenue IS NULL) AS missing_revenue,
    count(*) FILTER (WHERE invoice_year <> year(invoice_date)) AS year_mismatch,
    count(*) FILTER (WHERE invoice_month <> month(invoice_date)) AS month_mismatch,
    count(*) FILTER (WHERE invoice_hour <> hour(invoice_date)) AS hour_mismatch,
    count(*) FILTER (WHERE is_weekend <> (dayofweek(invoice_date) IN (0, 6))) AS weekend_mismatch
  FROM clean
)
SELECT "check", violations FROM c UNPIVOT (violations FOR "check" IN (
  remaining_duplicates, missing_invoice, missing_stock_code, missing_quantity, missing_date, missing_price,
  missing_customer, empty_invoice, empty_stock_code, empty_description, empty_country, misclassified_sales,
  misclassified_cancellations, misclassified_negative, misclassified_zero, misclassified_price,
  revenue_mismatch, missing_revenue, year_mismatch, month_mismatch, hour_mismatch, weekend_mismatch))
"""
)

# Exported CSV lines, parsed: the same rules as the Spark parser, written independently.
LOAD_CSV_LINES_SQL = r"""
WITH body AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(line_text, chr(13)) THEN left(line_text, length(line_text) - 1) ELSE line_text END AS l
  FROM retail_csv_text WHERE line_no <> 1
),
shaped AS (
  SELECT file_name, line_no,
    regexp_extract(l, '^("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|)$',
      ['f1','f2','f3','f4','f5','f6','f7','f8']) AS f,
    regexp_full_match(l, '("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|)') AS ok
  FROM body
),
fields AS (
  SELECT file_name, line_no, ok,
    list_transform([f.f1, f.f2, f.f3, f.f4, f.f5, f.f6, f.f7, f.f8],
      lambda x: CASE WHEN prefix(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS v
  FROM shaped
),
typed AS (
  SELECT file_name, line_no, ok, v,
    CASE WHEN regexp_full_match(v[4], '-?[0-9]+') THEN TRY_CAST(v[4] AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(v[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(v[5] AS TIMESTAMP) END AS invoice_date,
    CASE WHEN regexp_full_match(v[6], '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(v[6] AS DECIMAL(10,2)) END AS unit_price
  FROM fields
)
SELECT file_name, line_no, v[1] AS invoice_no, v[2] AS stock_code, v[3] AS description, quantity,
       invoice_date, unit_price, v[7] AS customer_id, v[8] AS country
FROM typed
WHERE ok AND quantity IS NOT NULL
  AND (v[5] = '' OR invoice_date IS NOT NULL)
  AND (v[6] = '' OR unit_price IS NOT NULL)
"""

QUANTITY_BY_TYPE_SQL = (
    CLEAN_LINES_CTE
    + """
SELECT transaction_type, count(*) AS row_count, min(quantity) AS min_quantity, max(quantity) AS max_quantity
FROM clean GROUP BY 1
"""
)
