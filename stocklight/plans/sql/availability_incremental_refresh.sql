-- uses: stock_keyed_replace AS plant_stock, changed_products AS products, availability
WITH named AS (
    SELECT rtrim(product, ' ') AS material FROM product_records WHERE feed = 'delta'
    UNION
    SELECT rtrim(material, ' ') FROM stock_records WHERE feed = 'delta'
)
SELECT *, EXISTS (SELECT 1 FROM named WHERE named.material = availability.material) AS refreshed FROM availability
