SELECT c.* EXCLUDE (unit_price) REPLACE (line_total::DOUBLE AS line_total), sale_invoice_no, sale_date,
       (c.invoice_date::DATE - sale_date::DATE)::INT AS days_after
FROM cancellation_items AS c
LEFT JOIN LATERAL (
    SELECT s.invoice_no AS sale_invoice_no, s.invoice_date AS sale_date
    FROM ${sold_lines} AS s
    WHERE s.customer_id = c.customer_id AND s.stock_code = c.stock_code AND s.invoice_date <= c.invoice_date
    ORDER BY sale_date DESC, sale_invoice_no DESC
    LIMIT 1
) ON true
