WITH lines AS (SELECT *, day(max(invoice_date) OVER ())::INT AS cutoff_day FROM ${sold_lines}), months AS (
    SELECT month, date_trunc('month', invoice_date) AS start, cutoff_day, sum(line_total) AS revenue,
           sum(if(day(invoice_date) <= cutoff_day, line_total, 0)) AS to_cutoff
    FROM lines
    GROUP BY ALL
), compared AS (
    SELECT months.*, months.to_cutoff * 100 - earlier.to_cutoff * 100 AS dividend, earlier.to_cutoff AS divisor
    FROM months LEFT JOIN months AS earlier ON earlier.start + INTERVAL 1 MONTH = months.start
)
SELECT month, cutoff_day, revenue::DOUBLE AS revenue, to_cutoff::DOUBLE AS revenue_to_cutoff,
       ${hundredths} AS change_pct
FROM compared
