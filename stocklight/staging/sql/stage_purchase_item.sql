-- uses: staged_records
SELECT record ->> 'PurchaseOrder' AS purchase_order,
       record ->> 'PurchaseOrderItem' AS purchase_order_item,
       record ->> 'Material' AS material,
       record ->> 'Plant' AS plant,
       record ->> 'StorageLocation' AS storage_location,
       record ->> 'Supplier' AS supplier,
       record ->> 'NetPriceAmount' AS net_price_amount,
       (record ->> 'PlannedDeliveryDurationInDays')::BIGINT AS planned_delivery_duration_in_days,
       (record ->> 'OverdelivTolrtdLmtRatioInPct')::DOUBLE AS overdeliv_tolrtd_lmt_ratio_in_pct,
       (record ->> 'IsCompletelyDelivered')::BOOLEAN AS is_completely_delivered,
       (record ->> 'GoodsReceiptIsExpected')::BOOLEAN AS goods_receipt_is_expected
FROM staged_records
WHERE table_name = 'STG_PurchaseOrder'
