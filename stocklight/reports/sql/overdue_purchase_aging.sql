-- uses: open_purchase_lines
SELECT plant, supplier,
       CASE WHEN age IS NULL THEN 'undated' WHEN age > 365 THEN 'over_365' WHEN age > 90 THEN '91_365'
            WHEN age > 30 THEN '31_90' WHEN age > 0 THEN '1_30' ELSE 'not_due' END AS age_bucket,
       count(*) AS line_count, count(DISTINCT purchase_order) AS order_count,
       round(ifnull(sum(expected_qty * price), 0), 2)::DECIMAL(28, 2) AS open_value
FROM (SELECT DISTINCT *, DATE '2025-10-01' - due_date AS age FROM open_purchase_lines)
GROUP BY ALL
