SELECT rtrim(production_plant, ' ') AS plant, rtrim(i.material, ' ') AS material, count(*) AS item_rows
FROM sales_order_items i
WHERE rtrim(production_plant, ' ') <> '' AND rtrim(i.material, ' ') <> ''
GROUP BY 1, 2
