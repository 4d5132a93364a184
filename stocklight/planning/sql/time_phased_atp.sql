-- uses: free_stock, unrejected_items, sales_line_rows, open_purchase_lines
WITH movements(material, plant, storage_location, day, supply, demand) AS (
    SELECT material, plant, storage_location, due_date, expected_qty, 0 FROM open_purchase_lines
    UNION ALL
    SELECT material, plant, storage_location, confirmed_day, 0, open_qty
    FROM unrejected_items JOIN sales_line_rows USING (sales_order, sales_order_item)
    UNION ALL
    SELECT material, plant, storage_location, NULL, 0, 0 FROM free_stock
), days AS (
    SELECT material, plant, storage_location, greatest(day, DATE '2025-10-01') AS due_date,
           ifnull(sum(supply), 0)::DECIMAL(28, 3) AS supply_qty, ifnull(sum(demand), 0)::DECIMAL(28, 3) AS demand_qty
    FROM movements
    GROUP BY ALL
), projection AS (
    SELECT days.*, (free + sum(supply_qty - demand_qty) OVER (
                        PARTITION BY material, plant, storage_location ORDER BY due_date
                    ))::DECIMAL(28, 3) AS projected_qty
    FROM days JOIN free_stock USING (material, plant, storage_location)
    WHERE due_date = DATE '2025-10-01' OR supply_qty <> 0 OR demand_qty <> 0
)
SELECT *, greatest(0, min(projected_qty) OVER (PARTITION BY material, plant, storage_location ORDER BY due_date
                                               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS promisable_qty
FROM projection
