WITH placed AS (
    SELECT invoice_no, customer_id, date_trunc('month', invoice_date) AS start,
           min(start) OVER (PARTITION BY customer_id) AS cohort
    FROM invoices
    WHERE customer_id IS NOT NULL
), grid AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size,
           unnest(range(date_diff('month', cohort, (SELECT max(start) FROM placed)) + 1))::INT AS months_since
    FROM placed
    GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       (20000 * active_customers + cohort_size) // (2 * cohort_size) / 100 AS retention_pct,
       coalesce(sum(line_total), 0)::DOUBLE AS revenue
FROM grid
LEFT JOIN (SELECT *, date_diff('month', cohort, start) AS months_since FROM placed) USING (cohort, months_since)
LEFT JOIN invoice_items USING (invoice_no)
GROUP BY cohort, months_since, cohort_size
