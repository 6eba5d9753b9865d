SELECT customer_id, sum(line_total)::DOUBLE AS revenue, count(DISTINCT invoice_no) AS orders
FROM ${sold_lines}
WHERE customer_id IS NOT NULL
GROUP BY ALL
ORDER BY revenue DESC, customer_id
LIMIT 10
