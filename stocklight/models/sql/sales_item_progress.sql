-- uses: unrejected_items, sales_line_rows
SELECT sales_order, sales_order_item, material, plant, storage_location, qty::DECIMAL(18, 3) AS requested_quantity,
       item_copies,
       ifnull(sum(ordered_qty), 0)::DECIMAL(28, 3) AS schedule_line_order_quantity,
       ifnull(sum(confirmed_qty), 0)::DECIMAL(28, 3) AS confd_order_qty_by_matl_avail_check,
       ifnull(sum(delivered_qty), 0)::DECIMAL(28, 3) AS delivered_qty_in_order_qty_unit,
       ifnull(sum(open_qty), 0)::DECIMAL(28, 3) AS open_confd_deliv_qty_in_ord_qty_unit
FROM (SELECT *, count(*) AS item_copies FROM unrejected_items GROUP BY ALL)
LEFT JOIN sales_line_rows USING (sales_order, sales_order_item)
GROUP BY ALL
