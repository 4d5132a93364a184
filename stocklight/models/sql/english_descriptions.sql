SELECT rtrim(product, ' ') AS material, product_description
FROM product_descriptions
WHERE rtrim(language_code, ' ') = 'EN'
