-- uses: product_dimension, inventory_position
SELECT material, factor, product_variants,
       greatest(1, (SELECT count(*) FROM english_descriptions d WHERE d.material = p.material)) AS description_rows,
       greatest(1, (SELECT count(*) FROM hierarchy_mapping WHERE product_hierarchy_level2_code = code))
           AS hierarchy_names,
       (factor - 1) * ifnull(stock_places, 0) AS extra_rows,
       ((factor - 1) * ifnull(on_hand, 0))::DECIMAL(28, 0) AS overstated_on_hand
FROM (SELECT material, product_hierarchy[:6] AS code, count(*) AS factor,
             count(DISTINCT [material_group_code, product_type]) AS product_variants
      FROM product_dimension GROUP BY ALL) p
LEFT JOIN (SELECT material, count(*) AS stock_places, sum(total_on_hand) AS on_hand
           FROM inventory_position GROUP BY ALL) USING (material)
WHERE factor > 1
