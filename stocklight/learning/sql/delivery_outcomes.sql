-- uses: purchase_timing
SELECT purchase_order, purchase_order_item, due_date, receipt_date > due_date AS is_late
FROM purchase_timing
WHERE due_date >= DATE '2025-04-01'
