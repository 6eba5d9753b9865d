WITH counts AS (
    SELECT stock_code, (SELECT count(*) FROM invoice_items WHERE stock_code = goods.stock_code) AS sold_lines,
           (SELECT count(*) FROM cancellation_items WHERE stock_code = goods.stock_code) AS cancelled_lines
    FROM ${goods} AS goods
)
SELECT *, (20000 * cancelled_lines + sold_lines) // nullif(2 * sold_lines, 0) / 100 AS rate_pct,
       coalesce(sum(cancelled_lines) FILTER (sold_lines > 0) OVER () / sum(sold_lines) OVER () * sold_lines, 0)
           AS expected_lines,
       sqrt(cancelled_lines) - sqrt(expected_lines) > 1.5 AS cancelled_often
FROM counts
WHERE sold_lines + cancelled_lines > 0
