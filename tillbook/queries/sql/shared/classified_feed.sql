-- Every row of the relation `feed`, normalized and classified. Copies stay.
WITH normalized AS (
    SELECT * REPLACE (
        trim(invoice_no, ${white_space}) AS invoice_no,
        trim(stock_code, ${white_space}) AS stock_code,
        trim(description, ${white_space}) AS description,
        CASE WHEN regexp_full_match(invoice_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d|\d\d?/\d\d?/\d{4} \d\d?:\d\d')
             THEN try_strptime(invoice_date, ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M']) END AS invoice_date)
    FROM feed
), judged AS (
    SELECT *,
           CASE WHEN invoice_no LIKE 'C%' THEN NULL
                WHEN coalesce(description, '') = '' THEN 'missing_description'
                WHEN regexp_full_match(invoice_no, '[0-9]{6}') IS NOT TRUE THEN 'invalid_invoice_format'
                WHEN unit_price <= 0 THEN 'price_zero_or_negative'
                WHEN quantity < 0 THEN 'negative_quantity_not_cancellation' END AS reject_reason
    FROM normalized
)
SELECT * EXCLUDE (reject_reason),
       customer_id IS NOT NULL AS has_customer,
       CASE WHEN reject_reason IS NULL THEN ${line_amount} END AS line_total,
       CASE WHEN reject_reason IS NULL THEN strftime(invoice_date, '%Y-%m') END AS invoice_month,
       CASE WHEN invoice_no LIKE 'C%' THEN 'cancellation' WHEN reject_reason IS NULL THEN 'clean' ELSE 'rejected' END
           AS disposition,
       reject_reason
FROM judged
