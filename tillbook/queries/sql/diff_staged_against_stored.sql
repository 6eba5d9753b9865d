WITH staged AS (SELECT invoice_no, stock_code, quantity, unit_price, line_total FROM staged_lines),
unmatched AS (
    SELECT 1 AS side, * FROM (FROM staged EXCEPT ALL FROM invoice_items)
    UNION ALL SELECT -1, * FROM (FROM invoice_items EXCEPT ALL FROM staged)
)
SELECT invoice_no, count(*) FILTER (side = 1) AS only_staged, count(*) FILTER (side = -1) AS only_stored,
       coalesce(sum(side * line_total), 0)::DOUBLE AS amount_difference,
       CASE WHEN NOT stored THEN 'not_stored' WHEN count(side) = 0 THEN 'same' ELSE 'different' END AS status
FROM (SELECT DISTINCT invoice_no, invoice_no IN (SELECT invoice_no FROM invoice_items) AS stored FROM staged)
LEFT JOIN unmatched USING (invoice_no)
GROUP BY invoice_no, stored
