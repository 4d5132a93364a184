-- uses: english_descriptions, chosen_hierarchy, hierarchy_mapping
SELECT material, product_description, material_group_code, product_type, product_hierarchy,
       product_hierarchy_level2_name
FROM (SELECT DISTINCT rtrim(product, ' ') AS material, rtrim(product_group, ' ') AS material_group_code,
                      rtrim(product_type, ' ') AS product_type
      FROM products)
LEFT JOIN english_descriptions USING (material)
LEFT JOIN chosen_hierarchy USING (material)
LEFT JOIN hierarchy_mapping ON product_hierarchy[:6] = product_hierarchy_level2_code
