SELECT DISTINCT delivery_document, delivery_document_item,
       rtrim(reference_sd_document, ' ') AS purchase_order,
       rtrim(reference_sd_document_item, ' ') AS purchase_order_item,
       rtrim(material, ' ') AS material, rtrim(plant, ' ') AS plant, actual_delivery_quantity::DECIMAL(28, 3) AS qty,
       product_availability_date::DATE AS arrival_date, rtrim(goods_movement_status, ' ') AS status
FROM inbound_delivery_items
