WITH counts AS (
    SELECT country AS spelling, count(*) AS row_count FROM raw_lines WHERE country IS NOT NULL GROUP BY ALL
), keyed AS (
    SELECT *, translate(trim(regexp_replace(spelling, '[' || ${white_space} || ']+', ' ', 'g'), ' '),
                        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS key
    FROM counts
)
SELECT spelling, first(spelling) OVER (PARTITION BY key ORDER BY row_count DESC, spelling) AS standard, row_count
FROM keyed
