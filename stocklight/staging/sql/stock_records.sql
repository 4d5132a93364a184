-- uses: page_records
SELECT record ->> 'Material' AS material,
       record ->> 'Plant' AS plant,
       record ->> 'StorageLocation' AS storage_location,
       record ->> 'Batch' AS batch,
       record ->> 'InventorySpecialStockType' AS inventory_special_stock_type,
       record ->> 'InventoryStockType' AS inventory_stock_type,
       record ->> 'MaterialBaseUnit' AS material_base_unit,
       record ->> 'MatlWrhsStkQtyInMatlBaseUnit' AS matl_wrhs_stk_qty_in_matl_base_unit,
       feed, scan_id
FROM page_records
WHERE entity = 'A_MatlStkInAcctMod'
