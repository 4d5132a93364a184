-- uses: english_descriptions, chosen_hierarchy
SELECT material AS product, if(length(product_hierarchy) >= 6, product_hierarchy[:6], NULL) AS current_code
FROM (SELECT rtrim(product, ' ') AS material, min(creation_date) AS created FROM products GROUP BY ALL)
LEFT JOIN chosen_hierarchy USING (material)
WHERE material IN (SELECT material FROM english_descriptions WHERE rtrim(product_description, ' ') <> '')
  AND (current_code IS NULL OR created IS NULL OR created >= DATE '2024-04-01')
