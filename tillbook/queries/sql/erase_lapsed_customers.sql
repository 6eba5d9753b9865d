WITH trade AS (
    SELECT 'invoices' AS table_name, * FROM invoices
    UNION ALL BY NAME SELECT 'cancellation_items' AS table_name, * FROM cancellation_items
), active AS (
    SELECT customer_id FROM trade WHERE invoice_date >= TIMESTAMP '2011-06-01'
), kept AS (
    SELECT 'customers' AS table_name, * FROM customers SEMI JOIN active USING (customer_id)
    UNION ALL BY NAME SELECT * REPLACE (if(customer_id IN (FROM active), customer_id, NULL) AS customer_id) FROM trade
)
SELECT table_name, customer_id, invoice_no, invoice_date, country, stock_code, quantity,
       unit_price::DOUBLE AS unit_price, line_total::DOUBLE AS line_total
FROM kept
