WITH cleaned AS ${clean_raw_feed}, repaired AS (
    SELECT invoice_no, stock_code,
           (SELECT description FROM cleaned WHERE disposition = 'clean' AND stock_code = line.stock_code
            GROUP BY description ORDER BY count(*) DESC, description LIMIT 1) AS description,
           quantity, invoice_date, unit_price, customer_id, country
    FROM cleaned AS line
    WHERE reject_reason = 'missing_description'
)
SELECT *, CASE WHEN description IS NULL THEN 'missing_description'
               WHEN regexp_full_match(invoice_no, '[0-9]{6}') IS NOT TRUE THEN 'invalid_invoice_format'
               WHEN unit_price <= 0 THEN 'price_zero_or_negative'
               WHEN quantity < 0 THEN 'negative_quantity_not_cancellation'
               ELSE 'recovered' END AS outcome
FROM repaired
