-- uses: stock_records
SELECT * EXCLUDE (feed, scan_id) FROM stock_records WHERE feed = 'full'
