-- uses: inventory_position, sales_demand, purchase_supply
WITH places AS (
    SELECT material, plant, storage_location,
           ifnull(sum(open_confd_deliv_qty_in_ord_qty_unit), 0)::DECIMAL(28, 3) AS open_qty,
           ifnull(sum(purchase_order_qty_atp), 0)::DECIMAL(28, 3) AS supply_qty
    FROM (SELECT * FROM sales_demand UNION ALL BY NAME SELECT * FROM purchase_supply)
    GROUP BY ALL
)
SELECT *, CASE WHEN ifnull(material, '') = '' OR ifnull(plant, '') = '' THEN 'blank_key'
               WHEN ifnull(storage_location, '') = '' THEN 'blank_location'
               WHEN EXISTS (SELECT 1 FROM inventory_position i WHERE i.material = p.material AND i.plant = p.plant)
               THEN 'other_location' ELSE 'not_stocked' END AS reason
FROM places p ANTI JOIN inventory_position USING (material, plant, storage_location)
WHERE open_qty <> 0 OR supply_qty <> 0
