WITH accepted AS MATERIALIZED (SELECT batch_id FROM ${stream_gate_deliveries} WHERE accepted),
feed AS (SELECT * EXCLUDE (batch_id, received_at) FROM arriving_lines SEMI JOIN accepted USING (batch_id)),
cleaned AS MATERIALIZED (SELECT DISTINCT * FROM ${classified_feed}),
staged_lines AS (FROM cleaned WHERE disposition = 'clean'),
stored AS (
    SELECT DISTINCT 'customers' AS table_name, customer_id FROM staged_lines WHERE customer_id IS NOT NULL
    UNION ALL BY NAME SELECT 'products' AS table_name, * FROM ${build_products}
    UNION ALL BY NAME SELECT 'invoices' AS table_name, * FROM ${build_invoices}
    UNION ALL BY NAME
    SELECT 'invoice_items' AS table_name, invoice_no, stock_code, quantity, unit_price, line_total FROM staged_lines
    UNION ALL BY NAME
    SELECT 'cancellation_items' AS table_name, * EXCLUDE (description, country)
    FROM cleaned WHERE disposition = 'cancellation'
)
SELECT table_name, invoice_no, invoice_date, customer_id, country, stock_code, description, is_product, quantity,
       unit_price::DOUBLE AS unit_price, line_total::DOUBLE AS line_total
FROM stored
