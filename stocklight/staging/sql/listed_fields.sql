-- The only fields that the product tables keep.
SELECT table_name, unnest(fields) AS field
FROM (VALUES
    ('STG_Product', ['Product', 'ProductType', 'CreationDate', 'ProductHierarchy', 'CreatedByUser', 'LastChangeDate',
                     'LastChangedByUser', 'LastChangeDateTime', 'IsMarkedForDeletion', 'ProductOldID', 'ProductGroup',
                     'BaseUnit', 'ItemCategoryGroup', 'Division', 'VolumeUnit', 'MaterialVolume', 'ANPCode',
                     'ExternalProductGroup', 'AuthorizationGroup']),
    ('STG_ProductDescription', ['Product', 'Language', 'ProductDescription']),
    ('STG_ProductSalesDelivery', ['Product', 'ProductSalesOrg', 'ProductDistributionChnl', 'MinimumOrderQuantity',
                                  'AccountDetnProductGroup', 'DeliveryNoteProcMinDelivQty', 'ItemCategoryGroup',
                                  'ProductHierarchy', 'FirstSalesSpecProductGroup', 'SecondSalesSpecProductGroup',
                                  'CashDiscountIsDeductible'])
) AS lists(table_name, fields)
