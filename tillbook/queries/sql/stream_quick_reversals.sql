SELECT invoice_no, invoice_date, customer_id, stock_code, quantity, unit_price::DOUBLE AS unit_price, sale_invoice_no,
       sale_date
FROM staged_cancellations AS c, LATERAL (
    SELECT s.invoice_no AS sale_invoice_no, s.invoice_date AS sale_date
    FROM staged_lines AS s
    WHERE s.customer_id = c.customer_id AND s.stock_code = c.stock_code AND s.unit_price = c.unit_price
      AND s.quantity > 0 AND s.quantity = -c.quantity
      AND c.invoice_date BETWEEN s.invoice_date AND s.invoice_date + INTERVAL 24 HOUR
    ORDER BY sale_date DESC, sale_invoice_no DESC
    LIMIT 1
)
