WITH checked AS (FROM suspect_lines),
errors AS (SELECT list(rule_name) AS names FROM ${sales_rules} WHERE severity = 'error')
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price::DOUBLE AS unit_price, customer_id,
       country,
       line_total::DOUBLE AS line_total,
       array_to_string([name FOR name IN broken IF list_contains(names, name)], ',') AS failed_rules
FROM ${broken_rules}, errors
WHERE list_has_any(broken, names)
