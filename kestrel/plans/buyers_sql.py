"""DuckDB SQL that states the answers of :mod:`kestrel.plans.buyers`."""

_BOUGHT = "SELECT *, strftime(invoice_ts AT TIME ZONE 'UTC', '%Y-%m') AS month FROM invoice_lines"

CUSTOMER_RETENTION = f"""
WITH bought AS (SELECT DISTINCT customer_id, month FROM ({_BOUGHT}) WHERE quantity > 0 AND customer_id IS NOT NULL),
     firsts AS (SELECT customer_id, min(month) AS cohort FROM bought GROUP BY ALL),
     cohorts AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY ALL),
     months AS (SELECT strftime(unnest(generate_series(
                    (SELECT min(month) || '-01' FROM bought)::DATE, (SELECT max(month) || '-01' FROM bought)::DATE,
                    INTERVAL 1 MONTH)), '%Y-%m') AS month)
SELECT c.cohort, m.month, c.n, (SELECT count(*) FROM bought b JOIN firsts f USING (customer_id)
                                WHERE f.cohort = c.cohort AND b.month = m.month)
FROM cohorts c JOIN months m ON m.month >= c.cohort
"""

POPULARITY_RESTATEMENTS = f"""
WITH lines AS ({_BOUGHT}),
     closes AS (SELECT DISTINCT month, ((month || '-01')::DATE + INTERVAL 1 MONTH) AS closed FROM lines),
     then_ AS (SELECT c.month, l.transaction_id, l.line_no, arg_max(l, l.loaded_at) AS v
               FROM lines l JOIN closes c ON l.loaded_at AT TIME ZONE 'UTC' < c.closed GROUP BY ALL),
     now_ AS (SELECT transaction_id, line_no, arg_max(l, l.loaded_at) AS v FROM lines l GROUP BY ALL),
     a AS (SELECT month, v.product_id AS product_id, count(DISTINCT v.customer_id) AS n FROM then_
           WHERE v.month = month AND v.quantity > 0 AND v.customer_id IS NOT NULL GROUP BY ALL),
     b AS (SELECT v.month AS month, v.product_id AS product_id, count(DISTINCT v.customer_id) AS n FROM now_
           WHERE v.quantity > 0 AND v.customer_id IS NOT NULL GROUP BY ALL)
SELECT month, product_id, coalesce(a.n, 0), coalesce(b.n, 0) FROM a FULL JOIN b USING (month, product_id)
WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)
"""
