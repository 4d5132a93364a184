-- uses: stage_billing_item, partner_records
WITH coded AS (
    SELECT entity, record ->> 'BillingDocument' AS code, record, times['BillingDocumentDate']::DATE AS billing_date,
           scan_id, page_no, position
    FROM staged_records WHERE table_name = 'STG_BillingHeader'
    UNION ALL
    SELECT entity, record ->> if(entity = 'A_Product', 'Product', 'ProfitCenter'), record, NULL,
           scan_id, page_no, position
    FROM page_records
    WHERE feed = 'full' AND (entity = 'A_Product' OR rtrim(record ->> 'Language', ' ') = 'EN')
    UNION ALL
    SELECT entity, record ->> 'Customer', record, NULL, scan_id, page_no, position FROM partner_records
), earliest AS (
    SELECT entity, rtrim(code, ' ') AS trimmed, record, billing_date
    FROM coded
    WHERE trimmed <> ''
    QUALIFY row_number() OVER (PARTITION BY entity, trimmed ORDER BY scan_id, page_no, position) = 1
)
SELECT billing_document, billing_document_item, h.billing_date,
       year(h.billing_date - INTERVAL 3 MONTH)::INTEGER AS fiscal_year,
       h.record ->> 'SalesOrganization' AS sales_organization, h.record ->> 'SoldToParty' AS sold_to_party,
       c.record ->> 'CustomerName' AS customer_name, material, p.record ->> 'ProductGroup' AS product_group, plant,
       profit_center, t.record ->> 'ProfitCenterName' AS profit_center_name,
       ifnull((h.record ->> 'BillingDocumentIsCancelled')::BOOLEAN, false) AS is_cancelled,
       h.record ->> 'TransactionCurrency' AS transaction_currency,
       billing_quantity::DECIMAL(28, 3) AS billing_quantity, net_amount::DECIMAL(28, 3) AS net_amount
FROM stage_billing_item
JOIN earliest h ON h.entity = 'A_BillingDocument' AND h.trimmed = rtrim(billing_document, ' ')
LEFT JOIN earliest c ON c.entity = 'A_Customer' AND c.trimmed = rtrim(h.record ->> 'SoldToParty', ' ')
LEFT JOIN earliest p ON p.entity = 'A_Product' AND p.trimmed = rtrim(material, ' ')
LEFT JOIN earliest t ON t.entity = 'A_ProfitCenterText' AND t.trimmed = rtrim(profit_center, ' ')
