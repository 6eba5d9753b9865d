WITH cleaned AS ${cleaned_lines},
staged_lines AS (FROM cleaned WHERE disposition = 'clean'),
checked AS (SELECT 1 AS part, * FROM staged_lines),
invoices AS ${build_invoices},
invoice_items AS (SELECT invoice_no, line_total FROM staged_lines),
cancellation_items AS (FROM cleaned WHERE disposition = 'cancellation')
FROM ${report_net_revenue_by_month}
WHERE (SELECT rules_failed + inconsistent_invoices FROM ${gate_counts}) = 0
