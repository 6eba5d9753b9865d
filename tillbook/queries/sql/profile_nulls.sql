SELECT column_name, count(*) - count(value) AS null_count,
       (20000 * null_count + count(*)) // (2 * count(*)) / 100 AS null_percent
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_lines) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
