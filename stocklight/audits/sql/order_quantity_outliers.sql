-- uses: unrejected_items
WITH centred AS (
    SELECT *, median(qty::DECIMAL(28, 5)) OVER alike AS middle, count(*) OVER alike AS items
    FROM (SELECT DISTINCT * FROM unrejected_items WHERE material <> '' AND qty > 0)
    WINDOW alike AS (PARTITION BY material, requested_quantity_unit)
), measured AS (
    SELECT *, median(abs(qty - middle)) OVER (PARTITION BY material, requested_quantity_unit) AS spread FROM centred
)
SELECT sales_order, sales_order_item, material, qty::DECIMAL(18, 3) AS requested_quantity,
       middle::DOUBLE AS median_qty, spread::DOUBLE AS deviation_qty
FROM measured
WHERE items >= 10 AND qty - middle > 10 * greatest(spread, 1)
