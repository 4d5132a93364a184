-- uses: stock_rows
SELECT plant, material_base_unit,
       ifnull(sum(qty), 0)::DECIMAL(28, 3) AS source_qty,
       (ifnull(sum(units), 0)::DECIMAL(28, 3) - source_qty)::DECIMAL(28, 3) AS rounding_qty,
       ifnull(sum(units) FILTER (NOT is_located), 0)::DECIMAL(28, 0) AS unlocated_qty,
       ifnull(sum(units) FILTER (is_located AND stock_type IN ('01', '02', '07')), 0)::DECIMAL(28, 0) AS on_hand_qty,
       ifnull(sum(units) FILTER (is_located AND stock_type IN ('04', '05', '06', '10', 'blank')), 0)::DECIMAL(28, 0)
           AS other_bucket_qty,
       (ifnull(sum(units), 0) - unlocated_qty - on_hand_qty - other_bucket_qty)::DECIMAL(28, 0) AS unlisted_type_qty
FROM (SELECT *, ifnull(storage_location, '') <> '' AS is_located FROM stock_rows)
GROUP BY plant, material_base_unit
