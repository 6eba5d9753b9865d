WITH checked AS (FROM suspect_lines)
SELECT count(*) AS invoices, count(*) FILTER (customer_values > 1) AS customer_conflicts,
       count(*) FILTER (country_values > 1) AS country_conflicts, count(*) FILTER (gap_us > 0) AS multi_date_invoices,
       coalesce(max(gap_us), 0) // 1000000 AS max_gap_seconds,
       coalesce(max(gap_us), 0) <= 3600000000 AS within_tolerance,
       count(*) FILTER (blocks_load) AS blocking_invoices
FROM ${invoice_checks}
