-- uses: stock_balance
SELECT rollup_level, material_base_unit, if(rollup_level LIKE 'plant%', plant, NULL) AS plant,
       if(rollup_level LIKE '%group', level2_code, NULL) AS level2_code,
       count(DISTINCT material) AS material_count, count(*) FILTER (atp_with_po < 0) AS short_rows,
       sum(total_on_hand)::DECIMAL(28, 0) AS total_on_hand, sum(cum_atp)::DECIMAL(28, 3) AS cum_atp,
       sum(atp_with_po)::DECIMAL(28, 3) AS atp_with_po
FROM (SELECT *, unnest(['plant_group', 'plant', 'group', 'all']) AS rollup_level FROM stock_balance)
GROUP BY 1, 2, 3, 4
