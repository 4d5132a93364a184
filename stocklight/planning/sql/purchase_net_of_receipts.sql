-- uses: purchase_item_rows, purchase_line_rows, distinct_deliveries
SELECT DISTINCT purchase_order, purchase_order_item, material, plant,
       ifnull(scheduled, 0)::DECIMAL(28, 3) AS scheduled_qty, ifnull(received, 0)::DECIMAL(28, 3) AS received_qty,
       ifnull(in_transit, 0)::DECIMAL(28, 3) AS in_transit_qty,
       greatest(scheduled_qty - received_qty, 0)::DECIMAL(28, 3) AS outstanding_qty,
       greatest(outstanding_qty - in_transit_qty, 0)::DECIMAL(28, 3) AS unannounced_qty
FROM purchase_item_rows
LEFT JOIN (SELECT purchase_order, purchase_order_item, sum(expected_qty) AS scheduled
           FROM (SELECT DISTINCT * FROM purchase_line_rows) GROUP BY ALL) USING (purchase_order, purchase_order_item)
LEFT JOIN (SELECT purchase_order, purchase_order_item, sum(qty) FILTER (status = 'C') AS received,
                  sum(qty) FILTER (status IN ('A', 'B')) AS in_transit
           FROM distinct_deliveries GROUP BY ALL) USING (purchase_order, purchase_order_item)
WHERE is_open
