-- The cancelled lines with their own month.
SELECT *, strftime(invoice_date, '%Y-%m') AS month FROM cancellation_items
