WITH checked AS (SELECT 1 AS part, * FROM staged_lines),
gate AS (SELECT rules_failed + inconsistent_invoices = 0 AS published FROM ${gate_counts}),
old(table_name, old_row_count, old_total) AS (
    SELECT 'customers', count(*), NULL FROM customers
    UNION ALL SELECT 'products', count(*), NULL FROM products
    UNION ALL SELECT 'invoices', count(*), NULL FROM invoices
    UNION ALL SELECT 'invoice_items', count(*), coalesce(sum(line_total), 0)::DOUBLE FROM invoice_items
    UNION ALL SELECT 'cancellation_items', count(*), coalesce(sum(line_total), 0)::DOUBLE FROM cancellation_items
), merged(table_name, row_count, total) AS (
    SELECT 'customers', count(*), NULL FROM (FROM customers UNION FROM ${build_customers})
    UNION ALL SELECT 'products', count(*), NULL FROM ${upsert_products}
    UNION ALL SELECT 'invoices', count(*), NULL FROM ${upsert_invoices}
    UNION ALL SELECT 'invoice_items', sum(line_count)::BIGINT, sum(amount) FROM ${replace_invoice_items}
    UNION ALL SELECT 'cancellation_items', count(*), sum(line_total) FROM ${append_new_cancellations}
)
SELECT old.*, if(published, coalesce(row_count, 0), old_row_count) AS row_count,
       if(published, coalesce(total, 0 * old_total), old_total) AS total, published
FROM old JOIN merged USING (table_name), gate
