WITH numbers AS (
    SELECT DISTINCT try_cast(invoice_no AS BIGINT) AS number
    FROM ${cleaned_lines}
    WHERE regexp_full_match(invoice_no, '[0-9]{6}')
)
SELECT number + 1 AS first_missing, next - 1 AS last_missing, next - number - 1 AS missing_count
FROM (SELECT number, lead(number) OVER (ORDER BY number) AS next FROM numbers)
WHERE missing_count > 0
