SELECT * EXCLUDE (is_product) FROM products WHERE is_product = 0
