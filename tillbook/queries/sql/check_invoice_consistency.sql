WITH checked AS (FROM suspect_lines)
SELECT invoice_no, line_count, customer_values, country_values, gap_us // 1000000 AS gap_seconds, blocks_load
FROM ${invoice_checks}
WHERE blocks_load OR gap_us > 0
