WITH lines AS (
    SELECT month, line_total, 'sale' AS kind FROM ${sold_lines}
    UNION ALL
    SELECT strftime(coalesce(sale_date, invoice_date), '%Y-%m'), line_total::DECIMAL(18, 2),
           if(sale_date IS NULL, 'unmatched', 'matched')
    FROM ${match_cancellations_to_sales}
)
SELECT month,
       coalesce(sum(line_total) FILTER (kind = 'sale'), 0)::DOUBLE AS gross_revenue,
       coalesce(sum(line_total) FILTER (kind = 'matched'), 0)::DOUBLE AS matched_cancellations,
       coalesce(sum(line_total) FILTER (kind = 'unmatched'), 0)::DOUBLE AS unmatched_cancellations,
       coalesce(sum(line_total), 0)::DOUBLE AS net_revenue
FROM lines
GROUP BY month
