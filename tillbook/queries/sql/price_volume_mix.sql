WITH sold AS (
    SELECT stock_code, date_trunc('month', invoice_date) AS start, sum(quantity) AS units, sum(line_total) AS revenue
    FROM ${sold_lines} SEMI JOIN ${goods} USING (stock_code)
    WHERE quantity > 0
    GROUP BY ALL
), paired AS (
    SELECT start, sold.revenue AS now, earlier.revenue AS before, earlier.units AS divisor,
           (sold.units - earlier.units)::BIGINT * earlier.revenue AS dividend
    FROM sold
    FULL JOIN (SELECT * REPLACE (start + INTERVAL 1 MONTH AS start) FROM sold) AS earlier USING (stock_code, start)
)
SELECT strftime(start, '%Y-%m') AS month, coalesce(sum(before), 0)::DOUBLE AS previous_revenue,
       coalesce(sum(volume), 0)::DOUBLE AS volume_effect,
       coalesce(sum(now - before - volume), 0)::DOUBLE AS price_effect,
       coalesce(sum(now) FILTER (before IS NULL), 0)::DOUBLE AS started,
       coalesce(sum(-before) FILTER (now IS NULL), 0)::DOUBLE AS stopped,
       coalesce(sum(now), 0)::DOUBLE AS revenue
FROM (SELECT unnest(generate_series(min(start) + INTERVAL 1 MONTH, max(start), INTERVAL 1 MONTH)) AS start FROM sold)
LEFT JOIN (SELECT *, ${hundredths}::DECIMAL(18, 2) AS volume FROM paired) USING (start)
GROUP BY start
