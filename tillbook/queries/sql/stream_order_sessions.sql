WITH marked AS (
    SELECT customer_id, invoice_date,
           invoice_date > lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) + INTERVAL 1 HOUR
               AS opens
    FROM invoices
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, min(invoice_date) AS session_start, max(invoice_date) AS session_end, count(*) AS invoices
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS session FROM marked)
GROUP BY customer_id, session
