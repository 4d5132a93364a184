-- uses: stock_rows, distinct_deliveries
SELECT material, plant, ifnull(stocked, 0)::DECIMAL(28, 3) AS stock_inbound_qty,
       ifnull(announced, 0)::DECIMAL(28, 3) AS announced_qty,
       (stock_inbound_qty - announced_qty)::DECIMAL(28, 3) AS difference_qty, earliest_arrival
FROM (SELECT material, plant, sum(qty) AS stocked FROM stock_rows WHERE stock_type = '10' GROUP BY ALL)
FULL JOIN (SELECT material, plant, sum(qty) AS announced, min(arrival_date) AS earliest_arrival
           FROM distinct_deliveries WHERE status IN ('A', 'B') GROUP BY ALL) USING (material, plant)
WHERE material <> '' AND plant <> '' AND difference_qty <> 0
