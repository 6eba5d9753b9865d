WITH cells AS (
    SELECT date_trunc('month', invoice_date) AS start, unnest(['quantity', 'unit_price']) AS column_name,
           unnest([quantity, unit_price]) AS value
    FROM staged_lines
    WHERE invoice_date IS NOT NULL
), sides AS (
    SELECT column_name, value, unnest([start, start + INTERVAL 1 MONTH]) AS start, unnest([1, 0]) AS own
    FROM cells
    WHERE value IS NOT NULL
), shares AS (
    SELECT column_name, start, sum(own) OVER pair AS n, sum(1 - own) OVER pair AS m,
           sum(own) OVER upto / n - sum(1 - own) OVER upto / m AS gap
    FROM sides
    WINDOW pair AS (PARTITION BY column_name, start), upto AS (PARTITION BY column_name, start ORDER BY value)
)
SELECT column_name, strftime(start, '%Y-%m') AS month, n::BIGINT AS value_count, m::BIGINT AS previous_count,
       max(abs(gap)) AS distance
FROM shares
WHERE n > 0 AND m > 0
GROUP BY ALL
