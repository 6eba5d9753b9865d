WITH countries AS (
    SELECT country, sum(line_total) AS revenue, count(DISTINCT customer_id) AS customers, 100 * revenue AS dividend
    FROM ${sold_lines}
    GROUP BY country
)
SELECT country, revenue::DOUBLE AS revenue, customers, ${hundredths} AS pct_of_total
FROM countries, (SELECT sum(line_total) AS divisor FROM invoice_items)
