-- uses: ordered_items
SELECT material, month_start,
       sum(if(date_trunc('month', order_day) = month_start, qty, 0))::DECIMAL(28, 3) AS actual_qty,
       sum(if(date_trunc('month', order_day) = DATE '2025-06-01', qty, 0))::DECIMAL(28, 3) AS naive_qty
FROM (SELECT *, unnest([DATE '2025-07-01', DATE '2025-08-01', DATE '2025-09-01']) AS month_start FROM ordered_items)
GROUP BY material, month_start
HAVING min(order_day) < DATE '2025-07-01'
