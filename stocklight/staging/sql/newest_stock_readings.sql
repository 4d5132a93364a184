-- uses: stock_records
SELECT * EXCLUDE (feed, scan_id)
FROM stock_records
WHERE feed = 'delta'
QUALIFY scan_id = max(scan_id) OVER (PARTITION BY rtrim(material, ' '), rtrim(plant, ' '))
