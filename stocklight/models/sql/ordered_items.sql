-- uses: unrejected_items, order_headers
SELECT DISTINCT * FROM unrejected_items JOIN order_headers USING (sales_order) WHERE material <> '' AND qty > 0
