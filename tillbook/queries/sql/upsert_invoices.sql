WITH staged AS ${build_invoices}
SELECT staged.*,
       CASE WHEN stored.invoice_no IS NULL THEN 'inserted' WHEN staged IS DISTINCT FROM stored THEN 'updated'
            ELSE 'unchanged' END AS action
FROM staged LEFT JOIN invoices AS stored ON staged.invoice_no = stored.invoice_no
UNION ALL SELECT *, 'kept' FROM invoices ANTI JOIN staged USING (invoice_no)
