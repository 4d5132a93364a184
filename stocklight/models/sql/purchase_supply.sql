-- uses: open_purchase_lines
SELECT material, plant, storage_location,
       sum(ordered_qty)::DECIMAL(28, 3) AS purchase_order_qty_ordered,
       sum(committed_qty)::DECIMAL(28, 3) AS purchase_order_qty_committed,
       sum(if(due_date >= DATE '2025-10-01', expected_qty, 0))::DECIMAL(28, 3) AS future_purchase_order_qty,
       sum(expected_qty)::DECIMAL(28, 3) AS purchase_order_qty_atp
FROM open_purchase_lines
GROUP BY ALL
