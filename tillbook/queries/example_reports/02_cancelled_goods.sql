-- Real products by the amount that was refunded for them.
WITH refunds AS (
    SELECT stock_code, -sum(quantity) AS units, -sum(line_total) AS refunded
    FROM cancellation_items
    GROUP BY stock_code
)
SELECT stock_code, description, units, refunded
FROM refunds
JOIN products USING (stock_code)
WHERE is_product = 1
ORDER BY refunded DESC, stock_code;
