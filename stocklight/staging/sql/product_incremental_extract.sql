-- uses: product_records
SELECT * EXCLUDE (feed, page_id, position)
FROM product_records
WHERE feed = 'delta' AND last_change_date_time > TIMESTAMP '2025-10-03'
