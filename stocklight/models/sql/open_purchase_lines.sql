-- uses: purchase_item_rows, purchase_line_rows
SELECT * FROM purchase_item_rows JOIN purchase_line_rows USING (purchase_order, purchase_order_item) WHERE is_open
