-- The distinct classified lines of the raw feed.
WITH feed AS (FROM raw_lines)
SELECT *, count(*) AS copies FROM ${classified_feed} GROUP BY ALL
