-- uses: distinct_sales_lines
SELECT plant, year(requested_day - INTERVAL 3 MONTH)::INTEGER AS fiscal_year,
       month(requested_day - INTERVAL 3 MONTH)::INTEGER AS fiscal_period, count(*) AS line_count,
       ifnull(sum(l.ordered_qty), 0)::DECIMAL(28, 3) AS ordered_qty,
       ifnull(sum(l.confirmed_qty), 0)::DECIMAL(28, 3) AS confirmed_qty,
       ifnull(sum(l.delivered_qty), 0)::DECIMAL(28, 3) AS delivered_qty,
       ifnull(sum(l.delivered_qty), 0)::DOUBLE / nullif(sum(l.ordered_qty), 0)::DOUBLE AS fill_rate,
       avg(if(confirmed_day <= requested_day, 1, 0)) AS on_time_share
FROM distinct_sales_lines l
WHERE requested_day < DATE '2025-10-01'
GROUP BY ALL
