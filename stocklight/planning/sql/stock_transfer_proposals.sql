-- uses: stock_balance
WITH plants AS (
    SELECT material, material_base_unit, plant, least(sum(cum_atp), sum(atp_with_po)) AS spare,
           -sum(atp_with_po) AS need
    FROM stock_balance
    WHERE plant IS NOT NULL AND material_base_unit IS NOT NULL
    GROUP BY ALL
), givers AS (
    SELECT *, sum(spare) OVER (PARTITION BY material, material_base_unit ORDER BY spare DESC, plant) AS upto
    FROM plants WHERE spare > 0
), takers AS (
    SELECT *, sum(need) OVER (PARTITION BY material, material_base_unit ORDER BY need DESC, plant) AS upto
    FROM plants WHERE need > 0
)
SELECT material, material_base_unit, g.plant AS from_plant, t.plant AS to_plant,
       (least(g.upto, t.upto) - greatest(g.upto - g.spare, t.upto - t.need))::DECIMAL(28, 3) AS transfer_qty
FROM givers g JOIN takers t USING (material, material_base_unit)
WHERE transfer_qty > 0
