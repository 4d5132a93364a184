SELECT sales_order, sales_order_item, schedule_line,
       requested_delivery_date::DATE AS requested_day, confirmed_delivery_date::DATE AS confirmed_day,
       confirmed_delivery_date,
       schedule_line_order_quantity::DECIMAL(28, 3) AS ordered_qty,
       confd_order_qty_by_matl_avail_check::DECIMAL(28, 3) AS confirmed_qty,
       delivered_qty_in_order_qty_unit::DECIMAL(28, 3) AS delivered_qty,
       open_confd_deliv_qty_in_ord_qty_unit::DECIMAL(28, 3) AS open_qty
FROM sales_schedule_lines
