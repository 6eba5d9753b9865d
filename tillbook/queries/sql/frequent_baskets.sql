WITH baskets AS ${baskets},
totals AS (SELECT count(DISTINCT invoice_no) AS n, greatest(10, ceil(n / 1000)) AS needed FROM baskets),
twos AS (
    SELECT invoice_no, [a.stock_code, b.stock_code] AS codes
    FROM baskets AS a JOIN baskets AS b USING (invoice_no)
    WHERE a.stock_code < b.stock_code
    QUALIFY count(*) OVER (PARTITION BY codes) >= (SELECT needed FROM totals)
), threes AS (
    SELECT invoice_no, codes || [stock_code] AS codes
    FROM twos JOIN baskets USING (invoice_no)
    WHERE codes[2] < stock_code
    QUALIFY count(*) OVER (PARTITION BY codes, stock_code) >= (SELECT needed FROM totals)
), fours AS (
    SELECT invoice_no, codes || [stock_code] AS codes
    FROM threes JOIN baskets USING (invoice_no) WHERE codes[3] < stock_code
)
SELECT codes[1] AS code_1, codes[2] AS code_2, codes[3] AS code_3, codes[4] AS code_4, count(*) AS baskets,
       count(*) / n AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours), totals
GROUP BY codes, n, needed
HAVING count(*) >= needed
