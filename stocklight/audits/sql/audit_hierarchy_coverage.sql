-- uses: product_dimension
SELECT product_hierarchy[:6] AS level2_code, product_hierarchy_level2_name, count(DISTINCT material) AS material_count
FROM product_dimension
GROUP BY ALL
