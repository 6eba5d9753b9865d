SELECT * REPLACE (unit_price::DOUBLE AS unit_price, line_total::DOUBLE AS line_total) FROM ${cleaned_lines}
