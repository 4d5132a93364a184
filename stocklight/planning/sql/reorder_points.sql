-- uses: ordered_items, purchase_item_rows
WITH demand AS (
    SELECT material, plant, order_day - DATE '2024-10-01' AS day, sum(qty)::DOUBLE AS qty
    FROM ordered_items
    WHERE plant <> '' AND day BETWEEN 0 AND 364
    GROUP BY ALL
), daily AS (
    SELECT material, plant, avg(ifnull(qty, 0)) AS daily_mean, stddev_pop(ifnull(qty, 0)) AS daily_stddev
    FROM (SELECT material, plant, unnest(range(365)) AS day FROM (SELECT DISTINCT material, plant FROM demand))
    LEFT JOIN demand USING (material, plant, day)
    GROUP BY ALL
)
SELECT *, 1.65 * daily_stddev * sqrt(lead_days) AS safety_stock, daily_mean * lead_days + safety_stock AS reorder_point
FROM daily
LEFT JOIN (SELECT material, plant, avg(planned_days) AS lead_days
           FROM (SELECT DISTINCT * FROM purchase_item_rows WHERE planned_days >= 0)
           GROUP BY ALL) USING (material, plant)
