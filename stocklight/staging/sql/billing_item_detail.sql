-- uses: billing_by_name
SELECT record ->> 'BillingDocument' AS billing_document,
       record ->> 'BillingDocumentItem' AS billing_document_item,
       record ->> 'SalesDocument' AS sales_document,
       record ->> 'SalesDocumentItem' AS sales_document_item,
       record ->> 'Material' AS material,
       record ->> 'Plant' AS plant,
       record ->> 'BillingQuantity' AS billing_quantity,
       record ->> 'NetAmount' AS net_amount,
       record ->> 'ProfitCenter' AS profit_center,
       days['CreationDate'] AS creation_date,
       creation_time_seconds,
       creation_date + to_seconds(creation_time_seconds) AS creation_date_time
FROM billing_by_name
WHERE table_name = 'STG_BillingItem'
