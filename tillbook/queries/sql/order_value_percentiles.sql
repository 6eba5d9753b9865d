WITH months AS (
    SELECT month, count(*) AS orders, list(amount ORDER BY amount) AS amounts
    FROM (SELECT month, invoice_no, sum(line_total)::DOUBLE AS amount FROM ${sold_lines} GROUP BY ALL)
    GROUP BY month
)
SELECT month, orders, amounts[ceil(orders * 0.25)::BIGINT] AS p25, amounts[ceil(orders * 0.5)::BIGINT] AS p50,
       amounts[ceil(orders * 0.75)::BIGINT] AS p75, amounts[ceil(orders * 0.99)::BIGINT] AS p99,
       amounts[orders] AS largest
FROM months
