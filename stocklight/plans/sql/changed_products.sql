-- uses: product_records, product_upsert
WITH named AS (SELECT product FROM product_records WHERE feed = 'delta')
SELECT product, product_group, product_type FROM products ANTI JOIN named USING (product)
UNION ALL
SELECT product, product_group, product_type FROM product_upsert SEMI JOIN named USING (product)
