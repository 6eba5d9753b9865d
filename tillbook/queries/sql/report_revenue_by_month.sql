SELECT month, dividend::DOUBLE AS revenue, divisor AS invoices, ${hundredths} AS avg_order_value
FROM (SELECT month, sum(line_total) AS dividend, count(DISTINCT invoice_no) AS divisor FROM ${sold_lines} GROUP BY ALL)
