SELECT sales_order, sales_order_item, rtrim(material, ' ') AS material, rtrim(production_plant, ' ') AS plant,
       rtrim(storage_location, ' ') AS storage_location, requested_quantity::DECIMAL(28, 3) AS qty,
       rtrim(requested_quantity_unit, ' ') AS requested_quantity_unit, net_amount::DECIMAL(28, 3) AS net_amount,
       nullif(rtrim(delivery_priority, ' '), '') AS priority
FROM sales_order_items
WHERE coalesce(rtrim(sales_document_rjcn_reason, ' '), '') = ''
