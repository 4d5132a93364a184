-- uses: staged_records
SELECT record ->> 'SalesOrder' AS sales_order,
       record ->> 'SalesOrderType' AS sales_order_type,
       record ->> 'SalesOrganization' AS sales_organization,
       record ->> 'SoldToParty' AS sold_to_party,
       times['CreationDate'] AS creation_date,
       times['LastChangeDateTime'] AS last_change_date_time,
       times['RequestedDeliveryDate'] AS requested_delivery_date,
       record ->> 'OverallTotalDeliveryStatus' AS overall_total_delivery_status,
       record ->> 'TransactionCurrency' AS transaction_currency,
       record ->> 'PurchaseOrderByCustomer' AS purchase_order_by_customer
FROM staged_records
WHERE table_name = 'STG_SalesOrder'
