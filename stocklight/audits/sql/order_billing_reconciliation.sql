-- uses: page_records, stage_billing_item
WITH lines AS (
    SELECT DISTINCT ON (record ->> 'SalesOrder', record ->> 'SalesOrderItem', record ->> 'ScheduleLine') record
    FROM page_records WHERE feed = 'full' AND entity = 'A_SalesOrderScheduleLine'
    ORDER BY scan_id, page_no, position
), headers AS (
    SELECT DISTINCT ON (document) record ->> 'BillingDocument' AS document,
           (record ->> 'BillingDocumentIsCancelled')::BOOLEAN AS is_cancelled
    FROM page_records WHERE feed = 'full' AND entity = 'A_BillingDocument'
    ORDER BY scan_id, page_no, position
), sides(sales_order, sales_order_item, delivered, billed) AS (
    SELECT record ->> 'SalesOrder', record ->> 'SalesOrderItem', record ->> 'DeliveredQtyInOrderQtyUnit', NULL
    FROM lines
    UNION ALL
    SELECT sales_document, sales_document_item, NULL, billing_quantity
    FROM stage_billing_item LEFT JOIN headers ON billing_document IS NOT DISTINCT FROM document
    WHERE rtrim(sales_document, ' ') <> '' AND is_cancelled IS NOT TRUE
)
SELECT sales_order, sales_order_item,
       ifnull(sum(delivered::DECIMAL(28, 3)), 0)::DECIMAL(28, 3) AS delivered_qty,
       ifnull(sum(billed::DECIMAL(28, 3)), 0)::DECIMAL(28, 3) AS billed_qty,
       CASE WHEN billed_qty = 0 THEN 'unbilled' WHEN billed_qty < delivered_qty THEN 'underbilled'
            ELSE 'overbilled' END AS finding
FROM sides
GROUP BY sales_order, sales_order_item
HAVING delivered_qty <> billed_qty
