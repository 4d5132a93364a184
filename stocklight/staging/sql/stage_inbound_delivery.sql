-- uses: staged_records
SELECT record ->> 'DeliveryDocument' AS delivery_document,
       record ->> 'DeliveryDocumentItem' AS delivery_document_item,
       record ->> 'ReferenceSDDocument' AS reference_sd_document,
       record ->> 'ReferenceSDDocumentItem' AS reference_sd_document_item,
       record ->> 'Material' AS material,
       record ->> 'Plant' AS plant,
       record ->> 'StorageLocation' AS storage_location,
       record ->> 'ActualDeliveryQuantity' AS actual_delivery_quantity,
       record ->> 'DeliveryQuantityUnit' AS delivery_quantity_unit,
       times['CreationDate'] AS creation_date,
       times['ProductAvailabilityDate'] AS product_availability_date,
       record ->> 'GoodsMovementStatus' AS goods_movement_status
FROM staged_records
WHERE table_name = 'STG_InboundDelivery'
