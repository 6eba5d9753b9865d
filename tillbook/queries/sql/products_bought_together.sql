WITH baskets AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS with_code FROM ${baskets})
SELECT a.stock_code, (row_number() OVER (PARTITION BY a.stock_code ORDER BY count(*) DESC, b.stock_code))::INT AS place,
       b.stock_code AS other_code, count(*) AS together, count(*) / a.with_code AS confidence,
       count(*) / a.with_code * (SELECT count(DISTINCT invoice_no) FROM baskets) / b.with_code AS lift
FROM baskets AS a JOIN baskets AS b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
GROUP BY a.stock_code, b.stock_code, a.with_code, b.with_code
HAVING together >= 2
QUALIFY place <= 5
