WITH feed AS (SELECT * EXCLUDE (received_at) RENAME (batch_id AS part) FROM arriving_lines),
checked AS (SELECT DISTINCT * FROM ${classified_feed} WHERE disposition = 'clean')
SELECT part AS batch_id, raw_rows, coalesce(max(rows_checked), 0) AS clean_rows,
       (count(*) FILTER (status = 'FAIL'))::INT AS rules_failed,
       (count(*) FILTER (status = 'WARN'))::INT AS rules_warned,
       rules_failed = 0 AS accepted
FROM (SELECT part, count(*) AS raw_rows FROM feed GROUP BY part) LEFT JOIN ${rule_results} USING (part)
GROUP BY part, raw_rows
