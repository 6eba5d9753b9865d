WITH lines AS (
    SELECT invoice_date::DATE AS day, count(*) OVER (PARTITION BY invoice_no, invoice_date::DATE) AS size
    FROM staged_lines
), days AS (
    SELECT day, count(lines.day) AS line_count, avg(size) AS invoice_size
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM lines)
    LEFT JOIN lines USING (day)
    GROUP BY day
), compared AS (
    SELECT *, if(count(*) OVER earlier = 4, median(line_count) OVER earlier, NULL) AS usual_lines,
           quantile_disc(invoice_size, 0.5) OVER (PARTITION BY weekday(day) ORDER BY day ROWS 4 PRECEDING) AS typical
    FROM days
    WINDOW earlier AS (PARTITION BY weekday(day) ORDER BY day ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
)
SELECT day, line_count, usual_lines,
       CASE WHEN abs(sqrt(line_count) - sqrt(usual_lines)) <= 1.5 * sqrt(typical) THEN NULL
            WHEN 3 * line_count < usual_lines THEN 'low' WHEN line_count > 3 * usual_lines THEN 'high' END AS alert
FROM compared
