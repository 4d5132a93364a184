-- uses: free_stock, distinct_sales_lines
WITH queue AS (
    SELECT *, greatest(ifnull(free, 0), 0)::DECIMAL(28, 3) AS available,
           sum(open_qty) OVER (PARTITION BY material, plant, storage_location
                               ORDER BY priority NULLS LAST, confirmed_delivery_date NULLS LAST, sales_order,
                                        sales_order_item, schedule_line) AS asked
    FROM distinct_sales_lines LEFT JOIN free_stock USING (material, plant, storage_location)
    WHERE open_qty > 0
)
SELECT sales_order, sales_order_item, schedule_line, material, plant, storage_location, open_qty,
       (least(asked, available) - least(asked - open_qty, available))::DECIMAL(28, 3) AS allocated_qty,
       (open_qty - allocated_qty)::DECIMAL(28, 3) AS backorder_qty
FROM queue
