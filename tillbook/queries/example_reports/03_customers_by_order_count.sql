-- How many listed customers have placed no order, one order, two, and so on.
WITH placed AS (
    SELECT customer_id, count(*) AS orders
    FROM invoices
    GROUP BY customer_id
)
SELECT coalesce(orders, 0) AS orders, count(*) AS customers
FROM customers
LEFT JOIN placed USING (customer_id)
GROUP BY 1
ORDER BY 1;
