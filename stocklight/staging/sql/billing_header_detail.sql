-- uses: billing_by_name
SELECT record ->> 'BillingDocument' AS billing_document,
       record ->> 'SalesOrganization' AS sales_organization,
       record ->> 'SoldToParty' AS sold_to_party,
       days['BillingDocumentDate'] AS billing_document_date,
       days['CreationDate'] AS creation_date,
       creation_time_seconds,
       creation_date + to_seconds(creation_time_seconds) AS creation_date_time,
       record ->> 'LastChangeDateTime' AS last_change_date_time,
       (record ->> 'BillingDocumentIsCancelled')::BOOLEAN AS billing_document_is_cancelled,
       record ->> 'TransactionCurrency' AS transaction_currency,
       days['FixedValueDate'] AS fixed_value_date
FROM billing_by_name
WHERE table_name = 'STG_BillingHeader'
