WITH entries AS (
    SELECT customer_id, 'sale' AS kind, invoice_no, invoice_date AS entry_date, coalesce(sum(line_total), 0) AS amount
    FROM invoices LEFT JOIN invoice_items USING (invoice_no)
    GROUP BY ALL
    UNION ALL
    SELECT customer_id, 'cancel', invoice_no, min(invoice_date), coalesce(sum(line_total), 0)
    FROM cancellation_items GROUP BY ALL
)
SELECT customer_id, row_number() OVER account AS entry_no, kind, invoice_no, entry_date, amount::DOUBLE AS amount,
       (sum(amount) OVER account)::DOUBLE AS balance
FROM entries
WHERE customer_id IS NOT NULL
WINDOW account AS (PARTITION BY customer_id ORDER BY entry_date NULLS LAST, kind DESC, invoice_no)
