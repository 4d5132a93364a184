-- uses: hierarchy_lines, product_dimension
SELECT *, (SELECT count(DISTINCT material) FROM product_dimension
           WHERE left(product_hierarchy, 3 * hierarchy_level) = code) AS material_count
FROM (SELECT DISTINCT n::INTEGER AS hierarchy_level, fields[2 * n - 3] AS code, fields[2 * n - 2] AS name,
             if(n > 2, fields[2 * n - 5], NULL) AS parent_code
      FROM hierarchy_lines, range(2, 5) AS levels(n))
WHERE code IS NOT NULL
