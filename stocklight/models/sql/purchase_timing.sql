-- uses: purchase_item_rows, purchase_line_rows, distinct_deliveries
SELECT DISTINCT *
FROM purchase_item_rows
JOIN (SELECT purchase_order, purchase_order_item, min(due_date) AS due_date
      FROM purchase_line_rows WHERE due_date IS NOT NULL GROUP BY ALL) USING (purchase_order, purchase_order_item)
LEFT JOIN (SELECT purchase_order, purchase_order_item, min(arrival_date) AS receipt_date
           FROM distinct_deliveries WHERE status = 'C' GROUP BY ALL) USING (purchase_order, purchase_order_item)
