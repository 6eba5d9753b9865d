WITH days AS (
    SELECT stock_code, invoice_date::DATE AS day, description
    FROM staged_lines
    WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY stock_code, day, description
    QUALIFY row_number() OVER (PARTITION BY stock_code, day ORDER BY count(*) DESC, description) = 1
), changes AS (
    FROM days QUALIFY description IS DISTINCT FROM lag(description) OVER (PARTITION BY stock_code ORDER BY day)
)
SELECT stock_code, (row_number() OVER code)::INT AS version, description, day AS valid_from,
       lead(day) OVER code AS valid_to
FROM changes
WINDOW code AS (PARTITION BY stock_code ORDER BY day)
