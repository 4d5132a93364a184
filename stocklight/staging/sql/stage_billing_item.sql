-- uses: staged_records
SELECT record ->> 'BillingDocument' AS billing_document,
       record ->> 'BillingDocumentItem' AS billing_document_item,
       record ->> 'SalesDocument' AS sales_document,
       record ->> 'SalesDocumentItem' AS sales_document_item,
       record ->> 'Material' AS material,
       record ->> 'Plant' AS plant,
       record ->> 'BillingQuantity' AS billing_quantity,
       record ->> 'NetAmount' AS net_amount,
       record ->> 'ProfitCenter' AS profit_center,
       times['CreationDate'] AS creation_date,
       record ->> 'CreationTime' AS creation_time,
       record ->> 'Batch' AS batch,
       record ->> 'CostCenter' AS cost_center,
       record ->> 'RetailPromotion' AS retail_promotion
FROM staged_records
WHERE table_name = 'STG_BillingItem'
