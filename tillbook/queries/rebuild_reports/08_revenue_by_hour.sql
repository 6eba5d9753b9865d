-- When in the day the shop earns its money.
SELECT hour(invoice_date) AS hour, coalesce(sum(amount), 0) AS revenue
FROM invoices
JOIN (SELECT invoice_no, sum(line_total) AS amount FROM invoice_items GROUP BY invoice_no) USING (invoice_no)
GROUP BY 1
ORDER BY 1
