WITH lines AS (
    SELECT invoice_no, quantity, line_total, 'kept' AS origin
    FROM invoice_items ANTI JOIN staged_lines USING (invoice_no)
    UNION ALL
    SELECT invoice_no, quantity, line_total,
           if(invoice_no IN (SELECT invoice_no FROM invoice_items), 'replaced', 'added')
    FROM staged_lines
)
SELECT invoice_no, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(line_total), 0)::DOUBLE AS amount, origin
FROM lines
GROUP BY ALL
