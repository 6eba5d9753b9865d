SELECT country, month,
       (row_number() OVER (PARTITION BY country, month ORDER BY sum(line_total) DESC, stock_code))::INT AS place,
       stock_code, sum(line_total)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units_sold
FROM ${sold_lines} SEMI JOIN ${goods} USING (stock_code)
GROUP BY country, month, stock_code
QUALIFY place <= 10
