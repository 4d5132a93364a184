-- uses: stage_purchase_item, stage_purchase_schedule
SELECT 'STG_PurchaseOrder' AS table_name, purchase_order, purchase_order_item, material, plant, storage_location,
       is_completely_delivered, goods_receipt_is_expected
FROM stage_purchase_item
UNION ALL BY NAME
SELECT 'STG_PurchaseOrderScheduleLine' AS table_name, purchasing_document AS purchase_order,
       purchasing_document_item AS purchase_order_item, schedule_line, schedule_line_delivery_date,
       schedule_line_order_quantity, schedule_line_committed_quantity
FROM stage_purchase_schedule
