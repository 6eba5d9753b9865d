WITH checked AS (SELECT 'staged_lines' AS part, *
FROM staged_lines UNION ALL SELECT 'suspect_lines', * FROM suspect_lines)
SELECT * RENAME (part AS source) FROM ${rule_results}
