-- uses: staged_records
SELECT record ->> 'BillingDocument' AS billing_document,
       record ->> 'SalesOrganization' AS sales_organization,
       record ->> 'SoldToParty' AS sold_to_party,
       times['BillingDocumentDate'] AS billing_document_date,
       times['CreationDate'] AS creation_date,
       record ->> 'CreationTime' AS creation_time,
       times['LastChangeDateTime'] AS last_change_date_time,
       (record ->> 'BillingDocumentIsCancelled')::BOOLEAN AS billing_document_is_cancelled,
       record ->> 'TransactionCurrency' AS transaction_currency,
       record ->> 'PaymentMethod' AS payment_method
FROM staged_records
WHERE table_name = 'STG_BillingHeader'
