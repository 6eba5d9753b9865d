WITH staged AS ${build_products}
SELECT stock_code, staged.description, coalesce(stored.is_product, staged.is_product) AS is_product,
       CASE WHEN stored.is_product IS NULL THEN 'inserted' WHEN staged.description = stored.description THEN 'unchanged'
            ELSE 'updated' END AS action
FROM staged LEFT JOIN products AS stored USING (stock_code)
UNION ALL SELECT *, 'kept' FROM products ANTI JOIN staged USING (stock_code)
