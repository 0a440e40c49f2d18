"""Reference SQL (DuckDB dialect) stating what the retail jobs return.

Each constant reads the tables as views named after them and computes the same rows
as the job of the same name in :mod:`kestrel.plans.retail`; the tests compare the two.
Timestamps are compared in UTC.
"""

_QUALIFYING = "quantity > 0 AND customer_id IS NOT NULL"

FILTER_PURCHASES = "SELECT * FROM invoice_lines WHERE quantity > 0"

FILTER_COUNTRY = "SELECT * FROM invoice_lines WHERE lower(country) = 'italy'"

TRANSACTION_COUNTS = f"""
SELECT (SELECT count(*) FROM invoice_lines) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT product_id, customer_id FROM invoice_lines
                              WHERE {_QUALIFYING} AND lower(country) = 'germany')) AS n_pairs
"""

PRODUCT_CUSTOMER_PAIRS = f"SELECT DISTINCT product_id, customer_id FROM invoice_lines WHERE {_QUALIFYING}"

PRODUCT_POPULARITY = f"""
SELECT product_id, count(DISTINCT customer_id) AS popularity
FROM invoice_lines WHERE {_QUALIFYING} GROUP BY product_id
"""

TOP_PRODUCTS = f"""
WITH p AS ({PRODUCT_POPULARITY})
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, product_id) AS INTEGER) AS position, product_id, popularity
FROM p ORDER BY popularity DESC, product_id LIMIT 10
"""

POPULARITY_REPORT = f"""
WITH p AS (SELECT product_id, count(DISTINCT customer_id) AS popularity FROM invoice_lines
           WHERE {_QUALIFYING} AND lower(country) = 'united_kingdom' GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, product_id) AS INTEGER) AS position, product_id, popularity
FROM p ORDER BY popularity DESC, product_id LIMIT 20
"""

PRODUCTS_BY_ID = f"""
WITH p AS ({PRODUCT_POPULARITY})
SELECT row_number() OVER (ORDER BY product_id) AS position, product_id, popularity FROM p
"""

POPULARITY_BY_COUNTRY = f"""
SELECT lower(country) AS country, product_id, count(DISTINCT customer_id) AS popularity
FROM invoice_lines WHERE {_QUALIFYING} AND country IS NOT NULL GROUP BY 1, 2
"""

TOP_PRODUCTS_PER_COUNTRY = f"""
WITH p AS ({POPULARITY_BY_COUNTRY}),
r AS (SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY popularity DESC, product_id) AS INTEGER)
             AS position, product_id, popularity FROM p)
SELECT * FROM r WHERE position <= 3
"""

CUSTOMER_BREADTH = f"""
SELECT customer_id, count(DISTINCT product_id) AS n_products FROM invoice_lines
WHERE {_QUALIFYING} GROUP BY customer_id
"""

MONTHLY_POPULARITY = f"""
SELECT strftime(timezone('UTC', invoice_ts), '%Y-%m') AS month, product_id,
       count(DISTINCT customer_id) AS popularity
FROM invoice_lines WHERE {_QUALIFYING} GROUP BY 1, 2
"""

POPULARITY_WITH_DESCRIPTIONS = f"""
WITH t AS ({TOP_PRODUCTS})
SELECT t.position, t.product_id, t.popularity, c.description, c.list_price
FROM t LEFT JOIN product_catalog c ON c.product_id = t.product_id
"""

UNKNOWN_PRODUCTS = """
SELECT l.product_id, count(*) AS n_rows, count(DISTINCT l.customer_id) AS n_customers
FROM invoice_lines l WHERE l.product_id NOT IN (SELECT product_id FROM product_catalog)
GROUP BY l.product_id
"""

INVOICE_LINE_QUALITY = """
SELECT 'null_customer' AS check_name, count(*) FILTER (WHERE customer_id IS NULL) AS n_rows FROM invoice_lines
UNION ALL SELECT 'non_positive_quantity', count(*) FILTER (WHERE quantity <= 0) FROM invoice_lines
UNION ALL SELECT 'null_country', count(*) FILTER (WHERE country IS NULL) FROM invoice_lines
UNION ALL SELECT 'unknown_product', count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM product_catalog))
          FROM invoice_lines
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM invoice_lines)
                                 - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines))
"""

DEDUPE_INVOICE_LINES = "SELECT DISTINCT * FROM invoice_lines"

UPSERT_INVOICE_LINES = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, line_no ORDER BY loaded_at DESC) AS rn
  FROM invoice_lines) WHERE rn = 1
"""

CURRENT_POPULARITY = f"""
WITH cur AS ({UPSERT_INVOICE_LINES})
SELECT product_id, count(DISTINCT customer_id) AS popularity FROM cur WHERE {_QUALIFYING} GROUP BY product_id
"""

DAILY_PAIR_MERGE = f"""
SELECT product_id, customer_id, min(invoice_ts) AS first_purchase_ts, max(invoice_ts) AS last_purchase_ts,
       CAST(count(DISTINCT CAST(timezone('UTC', invoice_ts) AS DATE)) AS INTEGER) AS n_days
FROM invoice_lines WHERE {_QUALIFYING} GROUP BY product_id, customer_id
"""

_FEED_FIELDS = r"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM retail_feed),
f AS (SELECT file_name, line_no, line, string_split(line, ',') AS f FROM l),
c AS (SELECT *, CASE
        WHEN line = '' THEN 'blank'
        WHEN len(f) <> 8 THEN 'field_count'
        WHEN f[2] = '' THEN 'product'
        WHEN NOT regexp_full_match(f[4], '-?[0-9]+') OR TRY_CAST(f[4] AS INTEGER) IS NULL THEN 'quantity'
        WHEN f[7] <> '' AND (NOT regexp_full_match(f[7], '[0-9]+') OR TRY_CAST(f[7] AS BIGINT) IS NULL)
             THEN 'customer'
      END AS reason FROM f)
"""

INGEST_RETAIL_FEED = _FEED_FIELDS + r"""
SELECT file_name, line_no, f[1] AS transaction_id, f[2] AS product_id, f[3] AS description,
       CAST(f[4] AS INTEGER) AS quantity,
       CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN timezone('UTC', try_strptime(f[5], '%Y-%m-%d %H:%M:%S')) END AS invoice_ts,
       CASE WHEN regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(f[6] AS DOUBLE) END AS unit_price,
       CASE WHEN f[7] <> '' THEN CAST(f[7] AS BIGINT) END AS customer_id,
       CASE WHEN f[8] <> '' THEN f[8] END AS country
FROM c WHERE reason IS NULL
"""

RETAIL_FEED_REJECTS = _FEED_FIELDS + "SELECT file_name, line_no, line, reason FROM c WHERE reason IS NOT NULL"

POPULARITY_REPORT_FROM_FEED = f"""
WITH rows AS ({INGEST_RETAIL_FEED}),
p AS (SELECT product_id, count(DISTINCT customer_id) AS popularity FROM rows WHERE {_QUALIFYING} GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, product_id) AS INTEGER) AS position, product_id, popularity
FROM p ORDER BY popularity DESC, product_id LIMIT 20
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH pairs AS (SELECT DISTINCT product_id, customer_id FROM invoice_lines
               WHERE quantity > 0 AND customer_id IS NOT NULL),
buyers AS (SELECT product_id, count(*) AS n FROM pairs GROUP BY 1),
shared AS (SELECT a.product_id, b.product_id AS partner_id, count(*) AS n_shared
           FROM pairs a JOIN pairs b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY 1, 2),
scored AS (SELECT s.*, n_shared / (p.n + q.n - n_shared) AS similarity
           FROM shared s JOIN buyers p ON p.product_id = s.product_id JOIN buyers q ON q.product_id = s.partner_id)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, partner_id) AS position,
       partner_id, n_shared, similarity
FROM scored QUALIFY position <= 5
"""
