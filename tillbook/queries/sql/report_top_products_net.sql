SELECT stock_code, description, sum(line_total)::DOUBLE AS net_revenue, sum(quantity)::BIGINT AS net_units
FROM ${goods} JOIN (FROM invoice_items UNION ALL BY NAME FROM cancellation_items) USING (stock_code)
GROUP BY ALL
ORDER BY net_revenue DESC NULLS LAST, stock_code
LIMIT 10
