WITH lines AS (
    SELECT invoice_date::DATE AS day, coalesce(line_total, 0) AS net,
           first_received_at >= day + INTERVAL 48 HOUR AS late
    FROM ${first_arrivals}
    WHERE disposition <> 'rejected' AND invoice_date IS NOT NULL
)
SELECT day, count(*) FILTER (NOT late) AS on_time_lines, sum(if(late, 0, net))::DOUBLE AS on_time_net,
       count(*) FILTER (late) AS late_lines, sum(if(late, net, 0))::DOUBLE AS late_net
FROM lines
GROUP BY day
