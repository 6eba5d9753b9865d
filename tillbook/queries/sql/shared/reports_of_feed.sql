-- The rows of the nine reports that a rebuild from the relation `feed` saves, or the one row `stopped`.
WITH cleaned AS MATERIALIZED (SELECT DISTINCT * FROM ${classified_feed}),
staged_lines AS (FROM cleaned WHERE disposition = 'clean'),
checked AS (SELECT 1 AS part, * FROM staged_lines),
gate AS MATERIALIZED (SELECT rules_failed + inconsistent_invoices = 0 AS passed FROM ${gate_counts}),
invoices AS ${build_invoices},
products AS ${build_products},
invoice_items AS (SELECT invoice_no, stock_code, quantity, unit_price, line_total FROM staged_lines),
cancellation_items AS (
    SELECT invoice_no, invoice_date, customer_id, stock_code, quantity, unit_price, line_total
    FROM cleaned WHERE disposition = 'cancellation'
), all_reports AS (
    FROM ${run_report_folder}
    UNION ALL
    SELECT '08_revenue_by_hour', row_number() OVER (ORDER BY hour(invoice_date)), hour(invoice_date)::VARCHAR,
           sum(line_total)::DOUBLE
    FROM invoices JOIN invoice_items USING (invoice_no) GROUP BY hour(invoice_date)
    UNION ALL
    SELECT '09_cancellations_by_code', row_number() OVER (ORDER BY stock_code NULLS FIRST), nullif(stock_code, ''),
           coalesce(sum(line_total), 0)::DOUBLE
    FROM cancellation_items GROUP BY stock_code
)
FROM all_reports WHERE (FROM gate)
UNION ALL SELECT 'stopped', 0, NULL, NULL FROM gate WHERE NOT passed
