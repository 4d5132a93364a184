-- uses: inventory_position, ordered_items
SELECT material, plant, on_hand_qty, max(order_day) AS last_order_date,
       ifnull(sum(qty) FILTER (order_day >= DATE '2025-10-01' - 90), 0)::DECIMAL(28, 3) AS recent_qty,
       on_hand_qty::DOUBLE * 90 / nullif(recent_qty, 0)::DOUBLE AS days_of_supply,
       CASE WHEN count(*) FILTER (order_day >= DATE '2025-10-01' - 365) = 0 THEN 'dead'
            WHEN on_hand_qty > 2 * recent_qty THEN 'slow' ELSE 'active' END AS stock_class
FROM (SELECT material, plant, sum(total_on_hand)::DECIMAL(28, 0) AS on_hand_qty FROM inventory_position GROUP BY ALL)
LEFT JOIN (SELECT * FROM ordered_items WHERE order_day < DATE '2025-10-01') USING (material, plant)
WHERE plant IS NOT NULL AND on_hand_qty > 0
GROUP BY material, plant, on_hand_qty
