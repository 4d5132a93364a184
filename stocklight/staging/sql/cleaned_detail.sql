-- uses: stage_product
-- The job finds columns and types in the data. This holds if every field is sent and date fields are over 80% dates.
SELECT *
FROM stage_product AS product(Product, ProductType, CreationDate, ProductHierarchy, CreatedByUser, LastChangeDate,
                              LastChangedByUser, LastChangeDateTime, IsMarkedForDeletion, ProductOldID, ProductGroup,
                              BaseUnit, ItemCategoryGroup, Division, VolumeUnit, MaterialVolume, ANPCode,
                              ExternalProductGroup, AuthorizationGroup)
