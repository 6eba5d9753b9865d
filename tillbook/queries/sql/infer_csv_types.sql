WITH cells AS (
    SELECT file_name, unnest(fields) AS content,
           unnest(['invoice_no', 'stock_code', 'description', 'quantity', 'invoice_date', 'unit_price', 'customer_id',
                   'country']) AS column_name
    FROM ${record_fields}
    WHERE fields IS NOT NULL
)
SELECT file_name, column_name,
       CASE WHEN count(content) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(content, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(content, '-?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
            ELSE 'text' END AS inferred_type,
       count(*) AS row_count, count(*) - count(content) AS null_count
FROM cells
GROUP BY ALL
