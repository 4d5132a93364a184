SELECT purchase_order, purchase_order_item, rtrim(material, ' ') AS material, rtrim(plant, ' ') AS plant,
       rtrim(storage_location, ' ') AS storage_location, rtrim(supplier, ' ') AS supplier,
       net_price_amount::DECIMAL(19, 3) AS price, planned_delivery_duration_in_days AS planned_days,
       NOT is_completely_delivered AS is_open
FROM purchase_order_items
