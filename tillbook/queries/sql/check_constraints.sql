SELECT 'customers_key' AS constraint_name, count(*) AS rows_checked,
       count(*) - count(DISTINCT customer_id) AS violations
FROM customers
UNION ALL SELECT 'products_key', count(*), count(*) - count(DISTINCT stock_code) FROM products
UNION ALL SELECT 'invoices_key', count(*), count(*) - count(DISTINCT invoice_no) FROM invoices
UNION ALL SELECT 'is_product_not_null', count(*), count(*) - count(is_product) FROM products
UNION ALL SELECT 'item_quantity_positive', count(*), count(*) FILTER (quantity <= 0) FROM invoice_items
UNION ALL SELECT 'item_price_positive', count(*), count(*) FILTER (unit_price <= 0) FROM invoice_items
