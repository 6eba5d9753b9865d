WITH lines AS (
    SELECT if(invoice_no IN (SELECT invoice_no FROM invoices), 'sale', 'orphan_sale') AS kind, stock_code, line_total
    FROM invoice_items
    UNION ALL SELECT 'cancel', stock_code, line_total FROM cancellation_items
)
SELECT kind,
       CASE WHEN is_product = 1 THEN 'product' WHEN is_product <> 1 THEN 'non_product'
            ELSE 'unlisted' END AS code_class,
       count(*) AS line_count, count(DISTINCT stock_code) AS codes, coalesce(sum(line_total), 0)::DOUBLE AS amount
FROM lines LEFT JOIN products USING (stock_code)
GROUP BY ALL
