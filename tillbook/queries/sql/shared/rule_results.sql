-- The quality report of each `part` of the relation `checked`.
SELECT part, rule_name, dimension, severity,
       count(*) AS rows_checked,
       count(*) FILTER (list_contains(broken, rule_name)) AS rows_failed,
       (20000 * (rows_checked - rows_failed) + rows_checked) // (2 * rows_checked) / 100 AS pass_rate,
       CASE WHEN rows_failed = 0 THEN 'PASS' WHEN severity = 'error' THEN 'FAIL' ELSE 'WARN' END AS status
FROM ${broken_rules}, ${sales_rules}
GROUP BY part, rule_name, dimension, severity
