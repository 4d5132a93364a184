-- uses: unrejected_items, order_headers
SELECT material, plant, storage_location, sum(qty)::DECIMAL(28, 3) AS future_requested_qty
FROM unrejected_items JOIN order_headers USING (sales_order)
WHERE status IN ('A', 'B') AND wanted_day >= DATE '2025-10-01'
GROUP BY ALL
