-- uses: inventory_position
SELECT material, plant, storage_location, ifnull(sum(valuate_free_stock), 0)::DECIMAL(28, 0) AS free
FROM inventory_position
WHERE plant IS NOT NULL
GROUP BY ALL
