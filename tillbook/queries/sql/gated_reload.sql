WITH attempts AS (
    SELECT 1 AS attempt, * FROM (WITH checked AS (SELECT 1 AS part, * FROM suspect_lines) FROM ${gate_counts})
    UNION ALL SELECT 2, * FROM (WITH checked AS (SELECT 1 AS part, * FROM staged_lines) FROM ${gate_counts})
), versions AS (
    SELECT 0 AS version, (SELECT count(*) FROM invoices) AS invoices, count(*) AS items, sum(line_total) AS revenue
    FROM invoice_items
    UNION ALL SELECT 1, count(DISTINCT invoice_no), count(*), sum(line_total) FROM suspect_lines
    UNION ALL SELECT 2, count(DISTINCT invoice_no), count(*), sum(line_total) FROM staged_lines
), outcomes AS (
    SELECT *, rules_failed + inconsistent_invoices = 0 AS published,
           max(if(published, attempt, 0)) OVER (ORDER BY attempt) AS version
    FROM attempts
)
SELECT attempt, rules_failed::INT AS failed_rules, inconsistent_invoices, published, invoices AS live_invoices,
       items AS live_items, coalesce(revenue, 0)::DOUBLE AS live_revenue
FROM outcomes JOIN versions USING (version)
