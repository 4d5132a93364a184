-- uses: free_stock, distinct_sales_lines, open_purchase_lines
WITH demand AS (
    SELECT *, (sum(open_qty) OVER (PARTITION BY material, plant
                                   ORDER BY confirmed_delivery_date NULLS LAST, sales_order, sales_order_item,
                                            schedule_line))::DECIMAL(28, 3) AS needed
    FROM distinct_sales_lines
    WHERE open_qty > 0 AND material <> '' AND plant <> ''
), sources(material, plant, turn, supply_type, purchase_order, purchase_order_item, purchase_schedule_line,
           supply_date, qty) AS (
    SELECT material, plant, 1, 'stock', NULL, NULL, NULL, DATE '2025-10-01', sum(free)::DECIMAL(28, 3)
    FROM free_stock GROUP BY material, plant
    UNION ALL
    SELECT material, plant, 2, 'purchase', purchase_order, purchase_order_item, schedule_line,
           greatest(due_date, DATE '2025-10-01'), expected_qty
    FROM (SELECT DISTINCT * FROM open_purchase_lines)
    UNION ALL
    SELECT material, plant, 3, 'uncovered', NULL, NULL, NULL, NULL, max(needed) FROM demand GROUP BY material, plant
), supply AS (
    SELECT *, (sum(qty) OVER (PARTITION BY material, plant
                              ORDER BY turn, supply_date, purchase_order, purchase_order_item,
                                       purchase_schedule_line))::DECIMAL(28, 3) AS reached
    FROM sources
    WHERE qty > 0
)
SELECT sales_order, sales_order_item, schedule_line, material, plant, supply_type, purchase_order, purchase_order_item,
       purchase_schedule_line, supply_date,
       (least(needed, reached) - greatest(needed - open_qty, reached - supply.qty))::DECIMAL(28, 3) AS pegged_qty
FROM demand JOIN supply USING (material, plant)
WHERE pegged_qty > 0
