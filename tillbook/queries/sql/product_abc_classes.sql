WITH totals AS (
    SELECT stock_code, coalesce(sum(gross), 0) AS gross, coalesce(sum(line_total), 0) AS net
    FROM (SELECT *, line_total AS gross FROM invoice_items UNION ALL BY NAME FROM cancellation_items)
    SEMI JOIN ${goods} USING (stock_code)
    GROUP BY stock_code
), shares AS (
    SELECT *, sum(greatest(net, 0)) OVER () AS overall, sum(net) OVER (ORDER BY net DESC, stock_code) - net AS ahead
    FROM totals
)
SELECT stock_code, gross::DOUBLE AS gross_revenue, net::DOUBLE AS net_revenue,
       row_number() OVER (ORDER BY gross DESC, stock_code) AS gross_rank,
       row_number() OVER (ORDER BY net DESC, stock_code) AS net_rank,
       CASE WHEN net <= 0 THEN 'C' WHEN ahead < 0.8 * overall THEN 'A' WHEN ahead < 0.95 * overall THEN 'B' ELSE 'C' END
           AS abc_class
FROM shares
