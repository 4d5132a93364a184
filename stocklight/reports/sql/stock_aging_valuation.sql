-- uses: inventory_position, distinct_deliveries, purchase_item_rows
WITH stock AS (
    SELECT material, plant, sum(total_on_hand)::DECIMAL(28, 3) AS on_hand
    FROM inventory_position WHERE plant IS NOT NULL GROUP BY ALL
), receipts AS (
    SELECT *, DATE '2025-10-01' - arrival_date AS age,
           (sum(qty) OVER (PARTITION BY material, plant
                           ORDER BY arrival_date DESC, delivery_document DESC, delivery_document_item DESC)
            - qty)::DECIMAL(28, 3) AS newer
    FROM distinct_deliveries
    WHERE status = 'C' AND qty > 0 AND arrival_date < DATE '2025-10-01'
), shares(material, plant, age_bucket, share, price) AS (
    SELECT material, plant,
           CASE WHEN age > 365 THEN 'over_365' WHEN age > 90 THEN '91_365' WHEN age > 30 THEN '31_90' ELSE '1_30' END,
           least(qty, on_hand - newer), price
    FROM receipts JOIN stock USING (material, plant)
    LEFT JOIN (SELECT DISTINCT purchase_order, purchase_order_item, price FROM purchase_item_rows)
        USING (purchase_order, purchase_order_item)
    UNION ALL
    SELECT material, plant, 'untraced', on_hand - ifnull(sum(qty), 0)::DECIMAL(28, 3), NULL
    FROM stock LEFT JOIN receipts USING (material, plant)
    GROUP BY material, plant, on_hand
)
SELECT material, plant, age_bucket, sum(share)::DECIMAL(28, 3) AS stock_qty,
       ifnull(sum(share) FILTER (price IS NULL), 0)::DECIMAL(28, 3) AS unpriced_qty,
       round(ifnull(sum(share * price), 0), 2)::DECIMAL(28, 2) AS stock_value
FROM shares
WHERE share > 0
GROUP BY ALL
