SELECT invoice_no, min(invoice_date) AS invoice_date, min(customer_id) AS customer_id, min(country) AS country
FROM staged_lines
GROUP BY invoice_no
