-- Every row of the relation `checked`, with the list of the sales rules that it breaks.
SELECT *, list_filter([
    CASE WHEN invoice_no IS NULL OR stock_code IS NULL OR quantity IS NULL OR unit_price IS NULL
              OR invoice_date IS NULL THEN 'required_columns_not_null' END,
    CASE WHEN quantity <= 0 THEN 'quantity_positive' END,
    CASE WHEN unit_price <= 0 THEN 'unit_price_positive' END,
    CASE WHEN regexp_full_match(invoice_no, '[0-9]{6}') IS NOT TRUE THEN 'invoice_no_six_digits' END,
    CASE WHEN row_number() OVER (PARTITION BY checked) > 1 THEN 'no_duplicate_rows' END,
    CASE WHEN abs(line_total - ${line_amount}) > 0.01 THEN 'line_total_consistent' END,
    CASE WHEN invoice_date NOT BETWEEN '2010-12-01' AND '2011-12-09 23:59:59' THEN 'invoice_date_in_range' END,
    CASE WHEN coalesce(trim(country, ${white_space}), '') = '' THEN 'country_not_empty' END,
    CASE WHEN quantity > 10000 THEN 'quantity_at_most_10000' END,
    CASE WHEN unit_price > 1000 THEN 'unit_price_at_most_1000' END,
    CASE WHEN regexp_full_match(stock_code, '[0-9]{5}[A-Za-z]{0,2}') IS NOT TRUE
         THEN 'stock_code_looks_like_product' END,
    CASE WHEN customer_id IS NULL THEN 'customer_id_present' END
], lambda name: name IS NOT NULL) AS broken
FROM checked
