-- uses: staged_records
SELECT record ->> 'PurchasingDocument' AS purchasing_document,
       record ->> 'PurchasingDocumentItem' AS purchasing_document_item,
       record ->> 'ScheduleLine' AS schedule_line,
       times['ScheduleLineOrderDate'] AS schedule_line_order_date,
       times['ScheduleLineDeliveryDate'] AS schedule_line_delivery_date,
       record ->> 'ScheduleLineOrderQuantity' AS schedule_line_order_quantity,
       record ->> 'ScheduleLineCommittedQuantity' AS schedule_line_committed_quantity
FROM staged_records
WHERE table_name = 'STG_PurchaseOrderScheduleLine'
