WITH key_lengths(table_name, n) AS (
    VALUES ('products', 1), ('sales_orders', 1), ('product_descriptions', 2), ('sales_order_items', 2),
           ('purchase_order_items', 2), ('inbound_delivery_items', 2), ('product_sales_delivery', 3),
           ('sales_schedule_lines', 3), ('purchase_schedule_lines', 3), ('plant_stock', 6)
), table_rows(table_name, fields) AS (
    SELECT 'products', [UNPACK(COLUMNS(*)::VARCHAR)] FROM products
    UNION ALL SELECT 'sales_orders', [UNPACK(COLUMNS(*)::VARCHAR)] FROM sales_orders
    UNION ALL SELECT 'product_descriptions', [UNPACK(COLUMNS(*)::VARCHAR)] FROM product_descriptions
    UNION ALL SELECT 'sales_order_items', [UNPACK(COLUMNS(*)::VARCHAR)] FROM sales_order_items
    UNION ALL SELECT 'purchase_order_items', [UNPACK(COLUMNS(*)::VARCHAR)] FROM purchase_order_items
    UNION ALL SELECT 'inbound_delivery_items', [UNPACK(COLUMNS(*)::VARCHAR)] FROM inbound_delivery_items
    UNION ALL SELECT 'product_sales_delivery', [UNPACK(COLUMNS(*)::VARCHAR)] FROM product_sales_delivery
    UNION ALL SELECT 'sales_schedule_lines', [UNPACK(COLUMNS(*)::VARCHAR)] FROM sales_schedule_lines
    UNION ALL SELECT 'purchase_schedule_lines', [UNPACK(COLUMNS(*)::VARCHAR)] FROM purchase_schedule_lines
    UNION ALL SELECT 'plant_stock', [UNPACK(COLUMNS(*)::VARCHAR)] FROM plant_stock
), per_key AS (
    SELECT table_name, list_count(fields[:n]) = n AS is_whole, [rtrim(f, ' ') FOR f IN fields[:n]] AS key,
           count(*) AS copies, count(DISTINCT fields[n + 1:]) AS variants
    FROM table_rows JOIN key_lengths USING (table_name)
    GROUP BY 1, 2, 3
)
SELECT table_name, ifnull(sum(copies), 0)::BIGINT AS row_count,
       ifnull(sum(copies) FILTER (NOT is_whole), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (is_whole) AS distinct_keys, count(*) FILTER (is_whole AND copies > 1) AS repeated_keys,
       count(*) FILTER (is_whole AND variants > 1) AS conflicting_keys, distinct_keys = row_count AS is_unique
FROM key_lengths LEFT JOIN per_key USING (table_name)
GROUP BY table_name
