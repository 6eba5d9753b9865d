-- The distinct real products of each invoice.
SELECT DISTINCT invoice_no, stock_code FROM invoice_items SEMI JOIN ${goods} USING (stock_code)
