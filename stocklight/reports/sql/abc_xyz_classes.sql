-- uses: ordered_items
WITH months AS (
    SELECT transaction_currency, material, month(order_day) AS month, sum(net_amount) AS value,
           (sum(qty) * 1000)::HUGEINT AS qty
    FROM ordered_items
    WHERE net_amount > 0 AND transaction_currency <> '' AND order_day BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'
    GROUP BY ALL
), materials AS (
    SELECT transaction_currency, material, sum(value)::DECIMAL(28, 3) AS order_value, sum(qty) AS summed,
           12 * sum(qty * qty) - summed * summed AS scatter
    FROM months
    GROUP BY transaction_currency, material
), ranked AS (
    SELECT *, sum(order_value) OVER (PARTITION BY transaction_currency) AS whole,
           sum(order_value) OVER (PARTITION BY transaction_currency ORDER BY order_value DESC, material) - order_value
               AS ahead
    FROM materials
)
SELECT transaction_currency, material, order_value,
       CASE WHEN 100 * ahead < 80 * whole THEN 'A' WHEN 100 * ahead < 95 * whole THEN 'B' ELSE 'C' END AS abc_class,
       sqrt(scatter) / summed AS variation,
       CASE WHEN 4 * scatter <= summed * summed THEN 'X' WHEN scatter <= summed * summed THEN 'Y' ELSE 'Z' END
           AS xyz_class
FROM ranked
