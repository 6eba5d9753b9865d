SELECT count(*) FILTER (quantity < 0) AS negative_quantity_rows,
       count(*) FILTER (unit_price <= 0) AS non_positive_price_rows,
       count(*) FILTER (invoice_no LIKE 'C%') AS cancellation_rows
FROM raw_lines
