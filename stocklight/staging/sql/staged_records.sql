-- uses: page_records, staging_sources
SELECT *
FROM page_records JOIN staging_sources USING (entity)
WHERE feed = 'full'
  AND (table_name NOT IN ('STG_SalesOrder', 'STG_BillingHeader')
       OR (record ->> 'SalesOrganization') >= '7500' AND (record ->> 'SalesOrganization') < '7600')
  AND (table_name <> 'STG_MaterialStockPlant'
       OR (record ->> 'Plant') IN ('7500', '7501', '7502', '750B', '7510', '7520', '7522', '7530', '7535', '7550',
                                   '7555', '7570', '7575'))
QUALIFY table_name <> 'STG_BillingItem' OR row_number() OVER (
    PARTITION BY table_name, record ->> 'BillingDocument', record ->> 'BillingDocumentItem'
    ORDER BY scan_id, page_no, position) = 1
