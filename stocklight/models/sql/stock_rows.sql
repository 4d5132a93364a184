SELECT rtrim(material, ' ') AS material, rtrim(plant, ' ') AS plant, rtrim(storage_location, ' ') AS storage_location,
       rtrim(material_base_unit, ' ') AS material_base_unit,
       coalesce(rtrim(inventory_stock_type, ' '), 'blank') AS stock_type,
       matl_wrhs_stk_qty_in_matl_base_unit::DECIMAL(28, 3) AS qty,
       round(qty)::DECIMAL(28, 0) AS units
FROM plant_stock
