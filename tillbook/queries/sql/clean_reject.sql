SELECT * EXCLUDE (line_total, invoice_month, disposition, copies) FROM ${clean_raw_feed} WHERE disposition = 'rejected'
