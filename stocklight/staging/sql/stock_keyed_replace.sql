-- uses: newest_stock_readings
SELECT s.*, 'staged' AS origin
FROM plant_stock s
ANTI JOIN newest_stock_readings r
       ON rtrim(s.material, ' ') IS NOT DISTINCT FROM rtrim(r.material, ' ')
      AND rtrim(s.plant, ' ') IS NOT DISTINCT FROM rtrim(r.plant, ' ')
UNION ALL
SELECT *, 'delta' FROM newest_stock_readings
