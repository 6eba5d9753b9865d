WITH lines AS (
    SELECT 'invoice_items' AS table_name, *, false AS appended FROM invoice_items
    UNION ALL BY NAME
    SELECT 'invoice_items' AS table_name, invoice_no, stock_code, quantity, unit_price, line_total, true AS appended
    FROM staged_lines ANTI JOIN invoice_items USING (invoice_no)
    UNION ALL BY NAME SELECT 'cancellation_items' AS table_name, *, false AS appended FROM cancellation_items
    UNION ALL BY NAME
    SELECT 'cancellation_items' AS table_name, *, true AS appended
    FROM staged_cancellations ANTI JOIN cancellation_items USING (invoice_no)
)
SELECT table_name,
       row_number() OVER (
           PARTITION BY table_name
           ORDER BY appended, invoice_no, stock_code NULLS FIRST, quantity NULLS FIRST, lines.unit_price NULLS FIRST,
                    lines.line_total NULLS FIRST, invoice_date NULLS FIRST, customer_id NULLS FIRST) AS item_id,
       invoice_no, invoice_date, customer_id, stock_code, quantity,
       unit_price::DOUBLE AS unit_price, line_total::DOUBLE AS line_total, appended
FROM lines
