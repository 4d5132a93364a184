-- uses: page_records
SELECT record ->> 'Product' AS product,
       record ->> 'ProductType' AS product_type,
       times['CreationDate'] AS creation_date,
       record ->> 'ProductHierarchy' AS product_hierarchy,
       record ->> 'CreatedByUser' AS created_by_user,
       times['LastChangeDate'] AS last_change_date,
       record ->> 'LastChangedByUser' AS last_changed_by_user,
       times['LastChangeDateTime'] AS last_change_date_time,
       (record ->> 'IsMarkedForDeletion')::BOOLEAN AS is_marked_for_deletion,
       record ->> 'ProductOldID' AS product_old_id,
       record ->> 'ProductGroup' AS product_group,
       record ->> 'BaseUnit' AS base_unit,
       record ->> 'ItemCategoryGroup' AS item_category_group,
       record ->> 'Division' AS division,
       record ->> 'VolumeUnit' AS volume_unit,
       record ->> 'MaterialVolume' AS material_volume,
       record ->> 'ANPCode' AS anp_code,
       record ->> 'ExternalProductGroup' AS external_product_group,
       record ->> 'AuthorizationGroup' AS authorization_group,
       feed, page_id, position
FROM page_records
WHERE entity = 'A_Product'
