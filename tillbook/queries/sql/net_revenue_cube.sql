WITH lines AS (
    SELECT strftime(min(invoice_date) OVER (PARTITION BY invoice_no), '%Y-%m') AS month, country, invoice_no,
           customer_id,
           coalesce(line_total, 0) AS gross, 0 AS cancelled
    FROM staged_lines
    UNION ALL SELECT strftime(invoice_date, '%Y-%m'), country, NULL, NULL, 0, coalesce(line_total, 0)
    FROM staged_cancellations
)
SELECT ['month_country', 'month', 'country', 'all'][grouping(month, country) + 1] AS level, month, country,
       sum(gross)::DOUBLE AS gross_revenue, sum(cancelled)::DOUBLE AS cancellations,
       sum(gross + cancelled)::DOUBLE AS net_revenue,
       count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS customers
FROM lines
GROUP BY CUBE (month, country)
HAVING count(*) > 0
