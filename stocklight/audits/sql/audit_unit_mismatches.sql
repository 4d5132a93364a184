-- uses: inventory_position, unrejected_items, sales_line_rows
SELECT material, plant, storage_location, material_base_unit, sum(l.open_qty)::DECIMAL(28, 3) AS open_qty,
       (sum(l.open_qty) FILTER (requested_quantity_unit IS DISTINCT FROM material_base_unit))::DECIMAL(28, 3)
           AS foreign_open_qty
FROM unrejected_items
JOIN sales_line_rows l USING (sales_order, sales_order_item)
JOIN inventory_position USING (material, plant, storage_location)
GROUP BY ALL
HAVING foreign_open_qty <> 0
