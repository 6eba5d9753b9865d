WITH lines AS (
    SELECT invoice_date::DATE AS day, line_total FROM (FROM ${sold_lines} UNION ALL BY NAME FROM cancellation_items)
), days AS (
    SELECT day, coalesce(sum(line_total), 0) AS net
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM lines)
    LEFT JOIN lines USING (day)
    GROUP BY day
)
SELECT day, net::DOUBLE AS net_revenue, (sum(net) OVER (ORDER BY day ROWS 6 PRECEDING))::DOUBLE AS net_7_days,
       (sum(net) OVER (ORDER BY day))::DOUBLE AS net_to_date
FROM days
