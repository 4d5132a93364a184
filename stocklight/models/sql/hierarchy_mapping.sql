-- uses: hierarchy_lines
SELECT DISTINCT fields[1] AS product_hierarchy_level2_code, fields[2] AS product_hierarchy_level2_name
FROM hierarchy_lines
