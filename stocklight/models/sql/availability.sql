-- uses: inventory_position, sales_demand, future_demand, purchase_supply, product_dimension
SELECT material, plant, storage_location, material_base_unit, total_on_hand, valuate_free_stock AS unrestricted_stock,
       blocked_stock, inventory_stock_type_04 AS in_transfer_stock, stock_in_quality_inspection,
       inbound_shipping_qty AS ib_shipping_notification, requested_quantity,
       schedule_line_order_quantity AS sales_order_qty,
       confd_order_qty_by_matl_avail_check AS confirmed_sales_order_qty,
       delivered_qty_in_order_qty_unit AS delivered_sales_order_qty,
       open_confd_deliv_qty_in_ord_qty_unit AS open_confirmed_sales_order_qty, sales_order_item_count,
       ifnull(future_requested_qty, 0) AS future_requested_qty,
       ifnull(purchase_order_qty_ordered, 0) AS purchase_order_ordered_qty,
       ifnull(purchase_order_qty_committed, 0) AS purchase_order_committed_qty,
       ifnull(purchase_order_qty_atp, 0) AS purchase_order_qty,
       ifnull(future_purchase_order_qty, 0) AS future_purchase_order_qty,
       (ifnull(unrestricted_stock, 0) - ifnull(open_confirmed_sales_order_qty, 0))::DECIMAL(28, 3) AS cum_atp,
       (cum_atp + purchase_order_qty)::DECIMAL(28, 3) AS atp_with_po, atp_with_po AS estimated_atp,
       product_dimension.* EXCLUDE (material)
FROM inventory_position
LEFT JOIN sales_demand USING (material, plant, storage_location)
LEFT JOIN future_demand USING (material, plant, storage_location)
LEFT JOIN purchase_supply USING (material, plant, storage_location)
LEFT JOIN product_dimension USING (material)
