-- Every column of every staged table, with its database type unless it is text.
SELECT table_name, column_name,
       CASE data_type WHEN 'TIMESTAMP' THEN 'DATETIME' WHEN 'BIGINT' THEN 'BIGINT' WHEN 'DOUBLE' THEN 'FLOAT'
                      WHEN 'BOOLEAN' THEN 'BOOLEAN' END AS scalar_type
FROM information_schema.columns
WHERE table_name IN ('products', 'product_descriptions', 'product_sales_delivery', 'plant_stock', 'sales_orders',
                     'sales_order_items', 'sales_schedule_lines', 'purchase_order_items', 'purchase_schedule_lines',
                     'inbound_delivery_items')
