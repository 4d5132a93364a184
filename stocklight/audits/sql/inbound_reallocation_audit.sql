-- uses: stock_rows, stock_by_type
WITH pools AS (
    SELECT material, plant, sum(coalesce(units, 0))::DECIMAL(28, 0) AS pool_qty
    FROM stock_rows
    WHERE stock_type = '10' AND coalesce(storage_location, '') = '' AND material IS NOT NULL AND plant IS NOT NULL
    GROUP BY ALL
), located AS (
    SELECT material, plant, list(storage_location) AS locations,
           if(count(*) = 1, min(storage_location), max(storage_location) FILTER (storage_location LIKE '%00')) AS target
    FROM stock_by_type
    WHERE storage_location <> ''
    GROUP BY ALL
)
SELECT material, plant, pool_qty, coalesce(len(locations), 0) AS located_rows, target AS target_location,
       coalesce(len([l FOR l IN locations IF l = target]), 0) AS credited_rows,
       CASE credited_rows WHEN 0 THEN 'lost' WHEN 1 THEN 'moved' ELSE 'multiplied' END AS outcome
FROM pools LEFT JOIN located USING (material, plant)
