SELECT DISTINCT ON (material) rtrim(product, ' ') AS material, rtrim(d.product_hierarchy, ' ') AS product_hierarchy
FROM product_sales_delivery d
ORDER BY rtrim(d.product_hierarchy, ' ') = '' NULLS LAST, rtrim(d.product_hierarchy, ' ')
