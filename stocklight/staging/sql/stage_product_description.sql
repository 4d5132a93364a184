-- uses: staged_records
SELECT record ->> 'Product' AS product,
       record ->> 'Language' AS language_code,
       record ->> 'ProductDescription' AS product_description
FROM staged_records
WHERE table_name = 'STG_ProductDescription'
