-- uses: free_stock, distinct_sales_lines, open_purchase_lines
SELECT purchase_order, purchase_order_item, schedule_line, material, plant, due_date,
       p.expected_qty::DECIMAL(18, 3) AS expected_qty,
       least(p.expected_qty,
             greatest(free, 0) - ifnull(owed, 0) + sum(p.expected_qty) OVER (
                 PARTITION BY material, plant
                 ORDER BY due_date NULLS LAST, purchase_order, purchase_order_item, schedule_line)
       )::DECIMAL(28, 3) AS surplus_qty
FROM (SELECT DISTINCT * FROM open_purchase_lines WHERE material <> '' AND plant <> '' AND expected_qty > 0) p
LEFT JOIN (SELECT material, plant, sum(free)::DECIMAL(28, 3) AS free FROM free_stock GROUP BY ALL)
    USING (material, plant)
LEFT JOIN (SELECT material, plant, sum(open_qty) AS owed FROM distinct_sales_lines WHERE open_qty > 0 GROUP BY ALL)
    USING (material, plant)
QUALIFY surplus_qty > 0
