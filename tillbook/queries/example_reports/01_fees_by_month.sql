-- What postage, fees and vouchers add to each month's gross revenue.
SELECT substring(CAST(invoice_date AS STRING), 1, 7) AS month, count(*) AS line_count, sum(line_total) AS revenue
FROM invoice_items
JOIN products USING (stock_code)
JOIN invoices USING (invoice_no)
WHERE is_product = 0
GROUP BY month
ORDER BY month;
