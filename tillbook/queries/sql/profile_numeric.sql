SELECT column_name, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM (SELECT quantity::DOUBLE AS quantity, unit_price::DOUBLE AS unit_price FROM raw_lines)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (quantity, unit_price))
GROUP BY column_name
