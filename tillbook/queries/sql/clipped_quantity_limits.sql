WITH RECURSIVE steps AS (
    SELECT stock_code, count(*) AS lines, 0 AS rounds, list(quantity::HUGEINT) AS kept
    FROM invoice_items
    WHERE quantity > 0
    GROUP BY stock_code
    UNION ALL
    SELECT stock_code, lines, rounds + 1,
           [q FOR q IN kept IF n * q <= s OR (n * q - s) * (n * q - s) <= 16 * (n * squares - s * s)] AS staying
    FROM (SELECT *, len(kept) AS n, list_sum(kept) AS s, list_sum([q * q FOR q IN kept]) AS squares FROM steps)
    WHERE len(staying) < n
)
SELECT stock_code, len(kept) AS kept_lines, lines - len(kept) AS removed_lines, rounds,
       list_avg(kept) + 4 * list_stddev_pop(kept) AS quantity_limit
FROM steps
QUALIFY rounds = max(rounds) OVER (PARTITION BY stock_code)
