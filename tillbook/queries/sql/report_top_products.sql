SELECT stock_code, description, sum(line_total)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units_sold
FROM ${goods} JOIN invoice_items USING (stock_code)
GROUP BY ALL
ORDER BY revenue DESC, stock_code
LIMIT 10
