SELECT invoice_no, stock_code, quantity, unit_price::DOUBLE AS unit_price, line_total::DOUBLE AS line_total
FROM staged_lines
