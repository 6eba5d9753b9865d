WITH cleaned AS ${cleaned_lines},
staged_lines AS (FROM cleaned WHERE disposition = 'clean'),
checked AS (SELECT 1 AS part, * FROM staged_lines),
gates AS (SELECT rules_failed, rules_warned, (rules_failed + inconsistent_invoices = 0)::INT AS completed
FROM ${gate_counts}),
invoices AS ${build_invoices},
products AS ${build_products},
invoice_items AS (SELECT invoice_no, stock_code, quantity, unit_price, line_total FROM staged_lines),
cancellation_items AS (SELECT * EXCLUDE (description) FROM cleaned WHERE disposition = 'cancellation'),
loaded AS (
    SELECT (SELECT count(DISTINCT customer_id) FROM staged_lines) AS customers,
           (SELECT count(*) FROM products) AS products,
           (SELECT count(*) FROM invoices) AS invoices,
           (SELECT count(*) FROM invoice_items) AS invoice_items,
           (SELECT count(*) FROM cancellation_items) AS cancellation_items,
           (SELECT count(*) FROM ${run_report_folder}) AS report_rows,
           coalesce(sum(gross_revenue), 0) AS gross_revenue,
           coalesce(sum(cancellations), 0) AS cancellations,
           coalesce(sum(net_revenue), 0) AS net_revenue
    FROM ${report_net_revenue_by_month}
)
UNPIVOT (SELECT * EXCLUDE (reconciled) FROM ${clean_reconcile}, gates LEFT JOIN loaded ON completed = 1)
ON COLUMNS(*)::DOUBLE INTO NAME measure VALUE value
