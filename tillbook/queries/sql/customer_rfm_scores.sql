WITH measures AS (
    SELECT customer_id, ((SELECT max(invoice_date) FROM invoices)::DATE - max(invoice_date)::DATE)::INT AS recency_days,
           count(*) AS orders
    FROM invoices
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
), nets AS (
    SELECT customer_id, sum(line_total) AS net
    FROM (FROM ${sold_lines} UNION ALL BY NAME FROM cancellation_items) GROUP BY ALL
)
SELECT measures.*, coalesce(net, 0)::DOUBLE AS net_revenue,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY coalesce(net, 0)) - 1) // count(*) OVER ())::INT AS monetary_score
FROM measures LEFT JOIN nets USING (customer_id)
