-- uses: stock_balance
SELECT plant,
       (row_number() OVER (PARTITION BY plant ORDER BY atp_with_po, material NULLS FIRST, storage_location,
                                                       material_base_unit NULLS FIRST))::INTEGER AS shortage_rank,
       material, storage_location, material_base_unit, cum_atp, purchase_order_qty, atp_with_po,
       count(*) OVER (PARTITION BY plant) AS plant_shortages
FROM stock_balance
WHERE atp_with_po < 0
QUALIFY shortage_rank <= 20
