WITH links(child_table, parent_table) AS (
    VALUES ('plant_stock', 'products'), ('sales_order_items', 'products'), ('purchase_order_items', 'products'),
           ('sales_order_items', 'sales_orders'), ('sales_schedule_lines', 'sales_order_items'),
           ('purchase_schedule_lines', 'purchase_order_items'), ('inbound_delivery_items', 'purchase_order_items')
), children(child_table, parent_table, parts) AS (
    SELECT 'plant_stock', 'products', [material] FROM plant_stock
    UNION ALL SELECT 'sales_order_items', 'products', [material] FROM sales_order_items
    UNION ALL SELECT 'purchase_order_items', 'products', [material] FROM purchase_order_items
    UNION ALL SELECT 'sales_order_items', 'sales_orders', [sales_order] FROM sales_order_items
    UNION ALL SELECT 'sales_schedule_lines', 'sales_order_items', [sales_order, sales_order_item]
              FROM sales_schedule_lines
    UNION ALL SELECT 'purchase_schedule_lines', 'purchase_order_items', [purchasing_document, purchasing_document_item]
              FROM purchase_schedule_lines
    UNION ALL SELECT 'inbound_delivery_items', 'purchase_order_items',
                     [reference_sd_document, reference_sd_document_item] FROM inbound_delivery_items
), parents(parent_table, parts) AS (
    SELECT 'products', [product] FROM products
    UNION ALL SELECT 'sales_orders', [sales_order] FROM sales_orders
    UNION ALL SELECT 'sales_order_items', [sales_order, sales_order_item] FROM sales_order_items
    UNION ALL SELECT 'purchase_order_items', [purchase_order, purchase_order_item] FROM purchase_order_items
)
SELECT child_table, parent_table, count(key) AS child_rows, count(*) FILTER (list_contains(key, '')) AS blank_rows,
       count(*) FILTER (NOT list_contains(key, '') AND found IS NULL) AS orphan_rows,
       count(DISTINCT key) FILTER (NOT list_contains(key, '') AND found IS NULL) AS orphan_keys
FROM links
LEFT JOIN (SELECT *, [ifnull(rtrim(p, ' '), '') FOR p IN parts] AS key FROM children) USING (child_table, parent_table)
LEFT JOIN (SELECT DISTINCT parent_table, [rtrim(p, ' ') FOR p IN parts] AS key, true AS found FROM parents)
    USING (parent_table, key)
GROUP BY ALL
