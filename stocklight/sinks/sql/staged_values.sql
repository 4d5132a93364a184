-- Every non-null value of every staged table, as text.
UNPIVOT (
    SELECT 'products' AS table_name, COLUMNS(*)::VARCHAR FROM products
    UNION ALL BY NAME SELECT 'product_descriptions' AS table_name, COLUMNS(*)::VARCHAR FROM product_descriptions
    UNION ALL BY NAME SELECT 'product_sales_delivery' AS table_name, COLUMNS(*)::VARCHAR FROM product_sales_delivery
    UNION ALL BY NAME SELECT 'plant_stock' AS table_name, COLUMNS(*)::VARCHAR FROM plant_stock
    UNION ALL BY NAME SELECT 'sales_orders' AS table_name, COLUMNS(*)::VARCHAR FROM sales_orders
    UNION ALL BY NAME SELECT 'sales_order_items' AS table_name, COLUMNS(*)::VARCHAR FROM sales_order_items
    UNION ALL BY NAME SELECT 'sales_schedule_lines' AS table_name, COLUMNS(*)::VARCHAR FROM sales_schedule_lines
    UNION ALL BY NAME SELECT 'purchase_order_items' AS table_name, COLUMNS(*)::VARCHAR FROM purchase_order_items
    UNION ALL BY NAME SELECT 'purchase_schedule_lines' AS table_name, COLUMNS(*)::VARCHAR FROM purchase_schedule_lines
    UNION ALL BY NAME SELECT 'inbound_delivery_items' AS table_name, COLUMNS(*)::VARCHAR FROM inbound_delivery_items
) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE text
