-- uses: ordered_items
SELECT material, count(*) AS item_count, avg(qty)::DOUBLE AS mean_qty,
       (DATE '2025-10-01' - max(order_day))::INTEGER AS idle_days
FROM ordered_items
WHERE order_day < DATE '2025-10-01'
GROUP BY material
