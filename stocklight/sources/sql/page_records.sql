-- uses: delivered_records
SELECT * FROM delivered_records WHERE is_first_delivery
