WITH lines AS (
    SELECT month, invoice_no, line_total, true AS before,
           invoice_no NOT IN (SELECT invoice_no FROM staged_lines) AS after
    FROM ${sold_lines}
    UNION ALL
    SELECT strftime(min(invoice_date) OVER (PARTITION BY invoice_no), '%Y-%m'), invoice_no, line_total, false, true
    FROM staged_lines
)
SELECT month,
       coalesce(sum(line_total) FILTER (before), 0)::DOUBLE AS old_revenue,
       count(DISTINCT invoice_no) FILTER (before) AS old_invoices,
       coalesce(sum(line_total) FILTER (after), 0)::DOUBLE AS revenue,
       count(DISTINCT invoice_no) FILTER (after) AS invoices
FROM lines
GROUP BY month
