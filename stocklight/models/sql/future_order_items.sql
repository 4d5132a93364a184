-- uses: unrejected_items
SELECT sales_order, sales_order_item, material, plant, storage_location, qty::DECIMAL(18, 3) AS requested_quantity,
       requested_delivery_date, rtrim(h.overall_total_delivery_status, ' ') AS overall_total_delivery_status
FROM unrejected_items JOIN sales_orders h USING (sales_order)
WHERE rtrim(h.overall_total_delivery_status, ' ') IN ('A', 'B') AND requested_delivery_date >= DATE '2025-10-01'
