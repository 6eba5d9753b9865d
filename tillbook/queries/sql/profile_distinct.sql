SELECT unnest(['customer_id', 'stock_code', 'country']) AS column_name,
       unnest([count(DISTINCT customer_id), count(DISTINCT stock_code), count(DISTINCT country)]) AS distinct_count
FROM raw_lines
