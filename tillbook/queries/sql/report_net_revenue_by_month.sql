WITH sold AS (SELECT month, sum(line_total) AS gross FROM ${sold_lines} GROUP BY ALL),
refunded AS (SELECT month, sum(line_total) AS refunds FROM ${cancelled_lines} GROUP BY ALL)
SELECT coalesce(sold.month, refunded.month) AS month, coalesce(gross, 0)::DOUBLE AS gross_revenue,
       coalesce(refunds, 0 * gross)::DOUBLE AS cancellations,
       coalesce(gross + refunds, gross, refunds)::DOUBLE AS net_revenue
FROM sold FULL JOIN refunded ON sold.month IS NOT DISTINCT FROM refunded.month
