WITH placed AS (
    SELECT invoice_no, invoice_date, customer_id, sum(line_total)::DOUBLE AS amount,
           list_sort(list((stock_code, quantity, unit_price))) AS basket
    FROM ${sold_lines}
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT invoice_no, lag(invoice_no) OVER same AS previous_invoice_no, customer_id,
       epoch_us(invoice_date - lag(invoice_date) OVER same) // 1000000 AS gap_seconds, amount
FROM placed
WINDOW same AS (PARTITION BY customer_id, basket ORDER BY invoice_date, invoice_no)
QUALIFY invoice_date <= lag(invoice_date) OVER same + INTERVAL 24 HOUR
