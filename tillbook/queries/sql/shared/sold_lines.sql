-- The items that have an invoice, with its header and month.
SELECT *, strftime(invoice_date, '%Y-%m') AS month FROM invoice_items JOIN invoices USING (invoice_no)
