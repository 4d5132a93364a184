-- uses: staged_records
SELECT record ->> 'Product' AS product,
       record ->> 'ProductSalesOrg' AS product_sales_org,
       record ->> 'ProductDistributionChnl' AS product_distribution_chnl,
       record ->> 'MinimumOrderQuantity' AS minimum_order_quantity,
       record ->> 'AccountDetnProductGroup' AS account_detn_product_group,
       record ->> 'DeliveryNoteProcMinDelivQty' AS delivery_note_proc_min_deliv_qty,
       record ->> 'ItemCategoryGroup' AS item_category_group,
       record ->> 'ProductHierarchy' AS product_hierarchy,
       record ->> 'FirstSalesSpecProductGroup' AS first_sales_spec_product_group,
       record ->> 'SecondSalesSpecProductGroup' AS second_sales_spec_product_group,
       (record ->> 'CashDiscountIsDeductible')::BOOLEAN AS cash_discount_is_deductible
FROM staged_records
WHERE table_name = 'STG_ProductSalesDelivery'
