WITH priced AS (
    SELECT *, median(unit_price::DECIMAL(18, 5)) OVER (PARTITION BY stock_code) AS median_price
    FROM invoice_items SEMI JOIN ${goods} USING (stock_code)
    WHERE unit_price > 0
)
SELECT invoice_no, stock_code, quantity, unit_price::DOUBLE AS unit_price, median_price::DOUBLE AS median_price,
       if(unit_price > median_price, 'high', 'low') AS direction
FROM priced
WHERE unit_price > 5 * median_price OR 5 * unit_price < median_price
