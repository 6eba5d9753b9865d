WITH feed AS (FROM raw_lines)
SELECT min(invoice_date) AS start_ts, max(invoice_date) AS end_ts FROM ${classified_feed}
