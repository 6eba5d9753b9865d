SELECT coalesce(month, 'undated') AS month, kind, invoice_no, invoice_date, customer_id, country, stock_code,
       description,
       is_product, quantity, line_total::DOUBLE AS line_total
FROM (SELECT 'sale' AS kind, * FROM ${sold_lines} UNION ALL BY NAME SELECT 'cancel' AS kind, * FROM ${cancelled_lines})
LEFT JOIN products USING (stock_code)
