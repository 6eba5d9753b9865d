SELECT is_product, count(*) AS product_count FROM products GROUP BY ALL
