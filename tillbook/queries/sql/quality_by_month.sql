WITH checked AS (SELECT strftime(invoice_date, '%Y-%m') AS part, * FROM suspect_lines)
SELECT * EXCLUDE (dimension, severity) RENAME (part AS month) FROM ${rule_results}
