SELECT (row_number() OVER (ORDER BY sales_order, sales_order_item))::INTEGER AS row_no, *
FROM (SELECT DISTINCT sales_order, sales_order_item, material, production_plant, storage_location, requested_quantity
      FROM sales_order_items
      WHERE (sales_order, sales_order_item) > ('1000000000', '000005'))
QUALIFY row_no <= 5000
