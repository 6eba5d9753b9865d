SELECT 'items_set_aside' AS remedy, invoice_no AS missing_key, count(*) AS row_count
FROM invoice_items ANTI JOIN invoices USING (invoice_no)
GROUP BY ALL
UNION ALL
SELECT 'product_added', stock_code, count(*) FROM invoice_items ANTI JOIN products USING (stock_code) GROUP BY ALL
UNION ALL
SELECT 'customer_added', customer_id::VARCHAR, count(*)
FROM invoices ANTI JOIN customers USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
