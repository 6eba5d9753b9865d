-- The twelve sales rules.
FROM (VALUES
    ('required_columns_not_null', 'Completeness', 'error'),
    ('quantity_positive', 'Validity', 'error'),
    ('unit_price_positive', 'Validity', 'error'),
    ('invoice_no_six_digits', 'Validity', 'error'),
    ('no_duplicate_rows', 'Uniqueness', 'error'),
    ('line_total_consistent', 'Consistency', 'error'),
    ('invoice_date_in_range', 'Plausibility', 'error'),
    ('country_not_empty', 'Completeness', 'error'),
    ('quantity_at_most_10000', 'Plausibility', 'warning'),
    ('unit_price_at_most_1000', 'Plausibility', 'warning'),
    ('stock_code_looks_like_product', 'Validity', 'warning'),
    ('customer_id_present', 'Completeness', 'warning')
) AS rules(rule_name, dimension, severity)
