-- What was taken back under each stock code, whether or not the code is a listed product.
SELECT stock_code, coalesce(sum(line_total), 0) AS cancellations
FROM cancellation_items
GROUP BY stock_code
ORDER BY stock_code
