WITH votes AS (
    SELECT rtrim(d.product, ' ') AS product, rtrim(product_hierarchy, ' ') AS code,
           count(DISTINCT [rtrim(product_sales_org, ' '), rtrim(product_distribution_chnl, ' ')]) AS channels
    FROM product_sales_delivery d
    WHERE code <> ''
    GROUP BY 1, 2
)
SELECT product, count(*) AS hierarchy_count, count(DISTINCT code[:6]) AS level2_count, min(code) AS chosen_hierarchy,
       first(code ORDER BY channels DESC, code) AS majority_hierarchy
FROM votes
GROUP BY product
HAVING hierarchy_count >= 2
