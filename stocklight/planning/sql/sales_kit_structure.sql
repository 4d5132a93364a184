WITH RECURSIVE items AS (
    SELECT DISTINCT i.sales_order, i.sales_order_item, p.sales_order_item AS parent,
           ifnull(i.net_amount::DECIMAL(28, 3), 0) AS amount
    FROM sales_order_items i
    LEFT JOIN sales_order_items p
           ON p.sales_order = i.sales_order AND p.sales_order_item = nullif(i.higher_level_item, '000000')
), descent AS (
    SELECT sales_order, sales_order_item, amount, [sales_order_item] AS path FROM items WHERE parent IS NULL
    UNION ALL
    SELECT i.sales_order, i.sales_order_item, i.amount, list_append(path, i.sales_order_item)
    FROM items i JOIN descent d ON d.sales_order = i.sales_order AND d.sales_order_item = i.parent
), beneath AS (
    SELECT sales_order, sales_order_item, count(*) AS kit_items, sum(amount)::DECIMAL(28, 3) AS kit_net_amount
    FROM (SELECT sales_order, unnest(path) AS sales_order_item, amount FROM descent)
    GROUP BY ALL
)
SELECT sales_order, sales_order_item, path[1] AS top_item, (len(path) - 1)::INTEGER AS depth, kit_items,
       kit_net_amount, path IS NULL AS reaches_loop
FROM items
LEFT JOIN descent USING (sales_order, sales_order_item)
LEFT JOIN beneath USING (sales_order, sales_order_item)
