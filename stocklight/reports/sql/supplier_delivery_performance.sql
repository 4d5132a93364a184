-- uses: purchase_timing
SELECT supplier, year(due_date - INTERVAL 3 MONTH)::INTEGER AS fiscal_year, count(*) AS item_count,
       count(*) FILTER (delay > 0) AS late_count, avg(delay) AS mean_delay_days,
       median(delay)::DOUBLE AS median_delay_days, max(delay)::INTEGER AS max_delay_days
FROM (SELECT *, receipt_date - due_date AS delay FROM purchase_timing)
WHERE supplier <> '' AND delay IS NOT NULL
GROUP BY ALL
