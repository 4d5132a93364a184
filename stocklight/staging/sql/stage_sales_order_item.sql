-- uses: staged_records
SELECT record ->> 'SalesOrder' AS sales_order,
       record ->> 'SalesOrderItem' AS sales_order_item,
       record ->> 'HigherLevelItem' AS higher_level_item,
       record ->> 'Material' AS material,
       record ->> 'ProductionPlant' AS production_plant,
       record ->> 'StorageLocation' AS storage_location,
       record ->> 'RequestedQuantity' AS requested_quantity,
       record ->> 'RequestedQuantityUnit' AS requested_quantity_unit,
       record ->> 'NetAmount' AS net_amount,
       record ->> 'DeliveryPriority' AS delivery_priority,
       record ->> 'SalesDocumentRjcnReason' AS sales_document_rjcn_reason,
       record ->> 'SalesOrderItemText' AS sales_order_item_text
FROM staged_records
WHERE table_name = 'STG_SalesOrderItem'
