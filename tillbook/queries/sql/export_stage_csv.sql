SELECT * REPLACE (
    nullif(invoice_no, '') AS invoice_no, nullif(stock_code, '') AS stock_code, nullif(description, '') AS description,
    nullif(country, '') AS country, nullif(invoice_month, '') AS invoice_month,
    unit_price::DOUBLE AS unit_price, line_total::DOUBLE AS line_total)
FROM suspect_lines
