-- uses: free_stock, distinct_sales_lines, open_purchase_lines
WITH arrivals(material, plant, day, qty) AS (
    SELECT material, plant, DATE '2025-10-01', greatest(sum(free), 0)::DECIMAL(28, 3) FROM free_stock GROUP BY ALL
    UNION ALL
    SELECT material, plant, greatest(due_date, DATE '2025-10-01'), expected_qty
    FROM (SELECT DISTINCT * FROM open_purchase_lines WHERE expected_qty > 0)
), supply AS (
    SELECT DISTINCT material, plant, day, sum(qty) OVER (PARTITION BY material, plant ORDER BY day) AS reached
    FROM arrivals
), demand AS (
    SELECT *, (sum(open_qty) OVER (PARTITION BY material, plant
                                   ORDER BY confirmed_delivery_date NULLS LAST, sales_order, sales_order_item,
                                            schedule_line))::DECIMAL(28, 3) AS cumulative_demand
    FROM distinct_sales_lines
    WHERE open_qty > 0 AND material <> '' AND plant <> ''
)
SELECT sales_order, sales_order_item, schedule_line, d.material, d.plant, cumulative_demand, min(day) AS promise_date,
       promise_date IS NULL OR ifnull(promise_date > confirmed_day, false) AS at_risk
FROM demand d LEFT JOIN supply s ON s.material = d.material AND s.plant = d.plant AND reached >= cumulative_demand
GROUP BY 1, 2, 3, 4, 5, 6, confirmed_day
