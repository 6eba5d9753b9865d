WITH months AS (
    SELECT strftime(first_received_at, '%Y-%m') AS month, count(*) AS line_count,
           list_sort(list(floor(epoch(first_received_at - invoice_date) / 3600)::BIGINT)) AS hours
    FROM ${first_arrivals}
    WHERE invoice_date IS NOT NULL
    GROUP BY month
)
SELECT month, line_count, hours[ceil(line_count * 0.5)::BIGINT] AS p50_hours,
       hours[ceil(line_count * 0.95)::BIGINT] AS p95_hours, hours[ceil(line_count * 0.99)::BIGINT] AS p99_hours,
       hours[line_count] AS max_hours
FROM months
