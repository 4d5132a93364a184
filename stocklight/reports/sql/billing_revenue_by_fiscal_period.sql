-- uses: staged_records, stage_billing_item
WITH headers AS (
    SELECT DISTINCT ON (billing_document) record ->> 'BillingDocument' AS billing_document, record,
           times['BillingDocumentDate'] - INTERVAL 3 MONTH AS shifted
    FROM staged_records WHERE table_name = 'STG_BillingHeader'
    ORDER BY scan_id, page_no, position
), months AS (
    SELECT record ->> 'SalesOrganization' AS sales_organization,
           record ->> 'TransactionCurrency' AS transaction_currency,
           year(shifted)::INTEGER AS fiscal_year, month(shifted)::INTEGER AS fiscal_period,
           count(DISTINCT billing_document) AS document_count,
           ifnull(sum(net_amount::DECIMAL(28, 3)), 0)::DECIMAL(28, 3) AS net_amount
    FROM stage_billing_item JOIN headers USING (billing_document)
    WHERE shifted IS NOT NULL AND (record ->> 'BillingDocumentIsCancelled') IS DISTINCT FROM 'true'
    GROUP BY ALL
)
SELECT m.*,
       (sum(m.net_amount) OVER (PARTITION BY m.sales_organization, m.transaction_currency, m.fiscal_year
                                ORDER BY m.fiscal_period))::DECIMAL(28, 3) AS year_to_date_amount,
       p.net_amount AS prior_year_amount
FROM months m
LEFT JOIN months p ON p.sales_organization = m.sales_organization
      AND p.transaction_currency IS NOT DISTINCT FROM m.transaction_currency
      AND p.fiscal_year = m.fiscal_year - 1 AND p.fiscal_period = m.fiscal_period
