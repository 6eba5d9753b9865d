WITH checked AS (FROM ${first_arrivals} WHERE disposition = 'clean')
SELECT invoice_no, min(invoice_date) AS invoice_date, min(customer_id) AS customer_id, min(country) AS country,
       line_count,
       coalesce(sum(line_total), 0)::DOUBLE AS amount, NOT blocks_load AS consistent
FROM checked JOIN ${invoice_checks} USING (invoice_no)
GROUP BY ALL
