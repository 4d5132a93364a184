-- uses: unrejected_items, sales_line_rows
SELECT *
FROM (SELECT DISTINCT * FROM sales_line_rows)
JOIN (SELECT DISTINCT * FROM unrejected_items) USING (sales_order, sales_order_item)
