-- uses: product_replacements
WITH RECURSIVE predecessors AS (
    SELECT product, min(old_id) FILTER (old_id IN (SELECT product FROM product_replacements)) AS predecessor
    FROM product_replacements
    GROUP BY product
), descent AS (
    SELECT product, product AS origin, 0 AS generation FROM predecessors WHERE predecessor IS NULL
    UNION ALL
    SELECT p.product, origin, generation + 1 FROM predecessors p JOIN descent d ON p.predecessor = d.product
)
SELECT *, origin IS NULL AS reaches_loop FROM predecessors LEFT JOIN descent USING (product)
