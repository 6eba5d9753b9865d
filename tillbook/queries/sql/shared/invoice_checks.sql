-- Each invoice of the relation `checked`, and how far its lines disagree.
SELECT invoice_no,
       count(*) AS line_count,
       count(DISTINCT [customer_id]) AS customer_values,
       count(DISTINCT [country]) AS country_values,
       coalesce(epoch_us(max(invoice_date)) - epoch_us(min(invoice_date)), 0) AS gap_us,
       customer_values > 1 OR country_values > 1 OR gap_us > 3600000000 AS blocks_load
FROM checked
WHERE invoice_no IS NOT NULL
GROUP BY invoice_no
