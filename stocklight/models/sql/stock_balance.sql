-- uses: availability
SELECT DISTINCT material, plant, storage_location, material_base_unit, total_on_hand, cum_atp, purchase_order_qty,
       atp_with_po, product_hierarchy[:6] AS level2_code
FROM availability
