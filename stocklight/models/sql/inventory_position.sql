-- uses: stock_by_type, inbound_reallocation_audit
SELECT s.* REPLACE ((inbound_shipping_qty + coalesce(pool_qty, 0))::DECIMAL(28, 0) AS inbound_shipping_qty),
       list_sum([0, valuate_free_stock, stock_in_quality_inspection, blocked_stock])::DECIMAL(28, 0) AS total_on_hand
FROM stock_by_type s
LEFT JOIN (SELECT material, plant, target_location AS storage_location, pool_qty FROM inbound_reallocation_audit)
    USING (material, plant, storage_location)
WHERE s.storage_location <> ''
