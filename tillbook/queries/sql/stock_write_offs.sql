WITH cleaned AS ${clean_raw_feed},
prices AS (SELECT stock_code, median(unit_price) AS price FROM cleaned WHERE disposition = 'clean' GROUP BY ALL)
SELECT stock_code, strftime(invoice_date, '%Y-%m') AS month, count(*) AS line_count, -sum(quantity)::BIGINT AS units,
       units * any_value(price) AS estimated_value
FROM cleaned LEFT JOIN prices USING (stock_code)
WHERE disposition = 'rejected' AND quantity < 0
GROUP BY stock_code, month
