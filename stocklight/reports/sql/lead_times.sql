-- uses: distinct_sales_lines, order_headers
SELECT plant, list(confirmed_day - order_day) AS lead_days
FROM distinct_sales_lines JOIN order_headers USING (sales_order)
WHERE plant <> '' AND confirmed_day IS NOT NULL AND order_day IS NOT NULL
GROUP BY plant
