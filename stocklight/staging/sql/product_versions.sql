-- uses: product_records
SELECT * FROM products
UNION ALL BY NAME
SELECT * EXCLUDE (feed) FROM product_records WHERE feed = 'delta' AND product IS NOT NULL
