WITH feed AS (FROM arriving_lines), lines AS (
    SELECT batch_id, received_at,
           (invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country) AS line,
           row_number() OVER (PARTITION BY line ORDER BY received_at, batch_id) = 1 AS is_new
    FROM ${classified_feed}
), deliveries AS (
    SELECT batch_id, min(received_at) AS received_at, count(*) AS row_count, count(*) FILTER (is_new) AS new_lines,
           list_sort(list(line)) AS content
    FROM lines
    GROUP BY batch_id
)
SELECT * EXCLUDE (content),
       nullif(first(batch_id) OVER (PARTITION BY content ORDER BY received_at, batch_id), batch_id) AS copy_of
FROM deliveries
