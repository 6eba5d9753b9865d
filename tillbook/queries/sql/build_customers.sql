SELECT DISTINCT customer_id FROM staged_lines WHERE customer_id IS NOT NULL
