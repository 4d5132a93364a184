-- The entity set behind each staging table, and the table's name in the detail load.
SELECT * FROM (VALUES
    ('STG_Product', 'A_Product', 'Product'),
    ('STG_ProductDescription', 'A_ProductDescription', 'ProductDescription'),
    ('STG_ProductSalesDelivery', 'A_ProductSalesDelivery', 'ProductSalesDelivery'),
    ('STG_SalesOrder', 'A_SalesOrder', 'SalesOrder'),
    ('STG_SalesOrderItem', 'A_SalesOrderItem', 'SalesItem'),
    ('STG_SalesOrderScheduleLine', 'A_SalesOrderScheduleLine', 'SalesSchedule'),
    ('STG_PurchaseOrder', 'A_PurchaseOrderItem', NULL),
    ('STG_PurchaseOrderScheduleLine', 'A_PurchaseOrderScheduleLine', NULL),
    ('STG_BillingHeader', 'A_BillingDocument', 'BillingHeader'),
    ('STG_BillingItem', 'A_BillingDocumentItem', 'BillingItem'),
    ('STG_InboundDelivery', 'A_InbDeliveryItem', NULL),
    ('STG_MaterialStock', 'A_MatlStkInAcctMod', 'MaterialStock'),
    ('STG_MaterialStockPlant', 'A_MatlStkInAcctMod', 'MaterialStockPlant')
) AS sources(table_name, entity, frame_name)
