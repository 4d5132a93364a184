SELECT purchasing_document AS purchase_order, purchasing_document_item AS purchase_order_item, schedule_line,
       schedule_line_delivery_date::DATE AS due_date,
       schedule_line_order_quantity::DECIMAL(19, 3) AS ordered_qty,
       schedule_line_committed_quantity::DECIMAL(19, 3) AS committed_qty,
       if(committed_qty <> 0, committed_qty, ordered_qty) AS expected_qty
FROM purchase_schedule_lines
