-- The real products.
SELECT stock_code, description FROM products WHERE is_product = 1
