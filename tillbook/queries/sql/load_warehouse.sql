WITH checked AS (FROM staged_lines), gate AS (SELECT count(*) = 0 AS passed FROM ${invoice_checks} WHERE blocks_load),
figures AS (
    SELECT 'customers' AS table_name, count(DISTINCT customer_id) AS row_count, NULL AS total FROM staged_lines
    UNION ALL SELECT 'products', count(DISTINCT stock_code), NULL FROM staged_lines
    UNION ALL SELECT 'invoices', count(DISTINCT invoice_no), NULL FROM staged_lines
    UNION ALL SELECT 'invoice_items', count(*), coalesce(sum(line_total), 0) FROM staged_lines
    UNION ALL SELECT 'cancellation_items', count(*), coalesce(sum(line_total), 0) FROM staged_cancellations
)
SELECT table_name, if(passed, row_count, NULL) AS row_count, if(passed, total, NULL)::DOUBLE AS total,
       if(passed, 'loaded', 'refused') AS status
FROM figures, gate
