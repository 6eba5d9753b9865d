WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', invoice_date) AS start,
           min(start) OVER (PARTITION BY customer_id) AS began
    FROM invoices
    WHERE customer_id IS NOT NULL
)
SELECT strftime(start, '%Y-%m') AS month, count(*) FILTER (began = start) AS new,
       count(*) FILTER (began < start AND was_active) AS retained,
       count(*) FILTER (began < start AND was_active IS NULL) AS returned, count(*) FILTER (began IS NULL) AS lapsed
FROM active
FULL JOIN (SELECT customer_id, start + INTERVAL 1 MONTH AS start, true AS was_active FROM active)
USING (customer_id, start)
WHERE start <= (SELECT max(invoice_date) FROM invoices)
GROUP BY start
