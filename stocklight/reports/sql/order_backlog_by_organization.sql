-- uses: distinct_sales_lines, order_headers
SELECT sales_organization, plant, requested_quantity_unit, count(DISTINCT sales_order) AS order_count,
       count(*) AS line_count, sum(l.open_qty)::DECIMAL(28, 3) AS open_qty,
       sum(if(confirmed_day < DATE '2025-10-01', l.open_qty, 0))::DECIMAL(28, 3) AS overdue_qty,
       min(confirmed_day) AS oldest_due
FROM distinct_sales_lines l LEFT JOIN order_headers USING (sales_order)
WHERE l.open_qty > 0
GROUP BY ALL
