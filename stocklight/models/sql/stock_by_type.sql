-- uses: stock_rows
SELECT material, plant, storage_location, material_base_unit,
       sum(if(stock_type = '01', units, 0))::DECIMAL(28, 0) AS valuate_free_stock,
       sum(if(stock_type = '02', units, 0))::DECIMAL(28, 0) AS stock_in_quality_inspection,
       sum(if(stock_type = '04', units, 0))::DECIMAL(28, 0) AS inventory_stock_type_04,
       sum(if(stock_type = '05', units, 0))::DECIMAL(28, 0) AS inventory_stock_type_05,
       sum(if(stock_type = '06', units, 0))::DECIMAL(28, 0) AS inventory_stock_type_06,
       sum(if(stock_type = '07', units, 0))::DECIMAL(28, 0) AS blocked_stock,
       sum(if(stock_type = '10', units, 0))::DECIMAL(28, 0) AS inbound_shipping_qty,
       sum(if(stock_type = 'blank', units, 0))::DECIMAL(28, 0) AS inventory_stock_type_blank
FROM stock_rows
GROUP BY ALL
