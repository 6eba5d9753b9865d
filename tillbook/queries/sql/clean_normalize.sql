WITH feed AS (FROM raw_lines)
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price::DOUBLE AS unit_price, customer_id,
       country
FROM ${classified_feed}
