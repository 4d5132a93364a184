-- uses: staged_records
SELECT record ->> 'SalesOrder' AS sales_order,
       record ->> 'SalesOrderItem' AS sales_order_item,
       record ->> 'ScheduleLine' AS schedule_line,
       times['RequestedDeliveryDate'] AS requested_delivery_date,
       times['ConfirmedDeliveryDate'] AS confirmed_delivery_date,
       record ->> 'ScheduleLineOrderQuantity' AS schedule_line_order_quantity,
       record ->> 'ConfdOrderQtyByMatlAvailCheck' AS confd_order_qty_by_matl_avail_check,
       record ->> 'DeliveredQtyInOrderQtyUnit' AS delivered_qty_in_order_qty_unit,
       record ->> 'OpenConfdDelivQtyInOrdQtyUnit' AS open_confd_deliv_qty_in_ord_qty_unit
FROM staged_records
WHERE table_name = 'STG_SalesOrderScheduleLine'
