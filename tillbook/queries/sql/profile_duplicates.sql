SELECT sum(copies - 1)::BIGINT AS duplicate_rows,
       (20000 * duplicate_rows + sum(copies)) // (2 * sum(copies)) / 100 AS duplicate_percent
FROM (SELECT *, count(*) AS copies FROM raw_lines GROUP BY ALL)
