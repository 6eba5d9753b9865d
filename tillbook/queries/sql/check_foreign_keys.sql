WITH links AS (
    SELECT 'items_to_invoices' AS constraint_name, invoice_no AS key,
           invoice_no IN (SELECT invoice_no FROM invoices) AS found
    FROM invoice_items
    UNION ALL SELECT 'items_to_products', stock_code, stock_code IN (SELECT stock_code FROM products) FROM invoice_items
    UNION ALL SELECT 'invoices_to_customers', customer_id::VARCHAR, customer_id IN (FROM customers) FROM invoices
)
SELECT constraint_name, count(key) AS rows_checked, count(key) FILTER (NOT found) AS violations,
       count(DISTINCT key) FILTER (NOT found) AS missing_keys
FROM links
GROUP BY constraint_name
