WITH cleaned AS ${cleaned_lines}, fates AS (
    SELECT 'raw' AS bucket, quantity, unit_price FROM raw_lines
    UNION ALL SELECT unnest(repeat(['duplicate'], copies - 1)), quantity, unit_price FROM cleaned
    UNION ALL SELECT coalesce(reject_reason, disposition), quantity, unit_price FROM cleaned
)
SELECT bucket, count(fates.bucket) AS row_count, count(*) FILTER (quantity < 0) AS negative_quantity_rows,
       count(*) FILTER (unit_price <= 0) AS non_positive_price_rows
FROM unnest(['raw', 'duplicate', 'cancellation', 'clean', 'missing_description', 'invalid_invoice_format',
             'price_zero_or_negative', 'negative_quantity_not_cancellation']) AS buckets(bucket)
LEFT JOIN fates USING (bucket)
GROUP BY bucket
