-- uses: purchase_item_rows, purchase_line_rows
SELECT purchase_order, purchase_order_item, schedule_line, due_date, ordered_qty::DECIMAL(18, 3) AS ordered_qty,
       committed_qty::DECIMAL(18, 3) AS committed_qty, expected_qty::DECIMAL(18, 3) AS expected_qty,
       material, plant, storage_location, item_copies
FROM purchase_line_rows
JOIN (SELECT *, count(*) AS item_copies FROM purchase_item_rows WHERE is_open GROUP BY ALL)
    USING (purchase_order, purchase_order_item)
