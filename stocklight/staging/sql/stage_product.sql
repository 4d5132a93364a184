-- uses: product_records
SELECT * EXCLUDE (feed, page_id, position) FROM product_records WHERE feed = 'full'
