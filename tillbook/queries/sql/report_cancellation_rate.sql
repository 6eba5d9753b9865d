WITH documents AS (
    SELECT strftime(invoice_date, '%Y-%m') AS month, invoice_no, false AS cancels FROM invoices
    UNION SELECT month, invoice_no, true FROM ${cancelled_lines}
)
SELECT month, count(month) FILTER (NOT cancels) AS normal_invoices, count(month) FILTER (cancels) AS cancelled_invoices,
       (20000 * cancelled_invoices + count(month)) // nullif(2 * count(month), 0) / 100 AS cancellation_rate_pct
FROM documents
GROUP BY month
