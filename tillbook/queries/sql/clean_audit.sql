WITH buckets AS ${reconcile_cleaning}
SELECT unnest(['clean_negative_quantity', 'clean_non_positive_price']) AS metric, NULL AS reject_reason,
       unnest([negative_quantity_rows, non_positive_price_rows]) AS row_count
FROM buckets
WHERE bucket = 'clean'
UNION ALL
SELECT 'rejected_negative_quantity', bucket, sum(negative_quantity_rows)::BIGINT
FROM buckets
WHERE bucket NOT IN ('raw', 'duplicate', 'cancellation', 'clean')
GROUP BY ROLLUP (bucket)
