-- uses: stage_product AS products, stage_product_description AS product_descriptions
-- uses: stage_product_sales_delivery AS product_sales_delivery, stage_stock_by_plant AS plant_stock
-- uses: stage_sales_order AS sales_orders, stage_sales_order_item AS sales_order_items
-- uses: stage_sales_schedule AS sales_schedule_lines, stage_purchase_item AS purchase_order_items
-- uses: stage_purchase_schedule AS purchase_schedule_lines, availability
SELECT * FROM availability
