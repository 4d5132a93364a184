-- uses: newest_stock_readings
WITH sides AS (
    SELECT rtrim(COLUMNS('^(material|plant|storage_location|inventory_stock_type|material_base_unit)$'), ' '),
           ifnull(matl_wrhs_stk_qty_in_matl_base_unit::DECIMAL(28, 3), 0) AS qty, is_new
    FROM (SELECT *, false AS is_new FROM plant_stock UNION ALL SELECT *, true FROM newest_stock_readings)
)
SELECT material, plant, storage_location, inventory_stock_type, material_base_unit,
       (sum(qty) FILTER (NOT is_new))::DECIMAL(28, 3) AS old_qty, (sum(qty) FILTER (is_new))::DECIMAL(28, 3) AS new_qty,
       sum(if(is_new, qty, -qty))::DECIMAL(28, 3) AS delta_qty,
       CASE WHEN old_qty IS NULL THEN 'added' WHEN new_qty IS NULL THEN 'removed' ELSE 'changed' END AS change_type
FROM (SELECT * FROM sides QUALIFY bool_or(is_new) OVER (PARTITION BY material, plant))
GROUP BY 1, 2, 3, 4, 5
HAVING old_qty IS DISTINCT FROM new_qty
