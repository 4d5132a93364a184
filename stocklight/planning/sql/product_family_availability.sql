-- uses: stock_balance, product_replacements
WITH RECURSIVE links(one, other) AS (
    SELECT product, old_id FROM product_replacements WHERE old_id IS NOT NULL
    UNION
    SELECT old_id, product FROM product_replacements WHERE old_id IS NOT NULL
), reach(start, material) AS (
    SELECT one, one FROM links GROUP BY one HAVING one <= min(other)
    UNION
    SELECT start, other FROM reach JOIN links ON one = material WHERE other > start
)
SELECT ifnull(smallest, material) AS family_id, plant, material_base_unit, count(*) AS material_count,
       count(*) FILTER (atp < 0) AS short_materials, sum(atp)::DECIMAL(28, 3) AS family_atp,
       short_materials > 0 AND family_atp >= 0 AS is_coverable
FROM (SELECT material, plant, material_base_unit, sum(atp_with_po) AS atp FROM stock_balance GROUP BY ALL)
LEFT JOIN (SELECT material, min(start) AS smallest FROM reach GROUP BY ALL) USING (material)
GROUP BY 1, 2, 3
