-- uses: product_master, availability
SELECT model_name, row_count, column_count, control_total::DECIMAL(28, 3) AS control_total
FROM (
    SELECT 'INT_ProductMaster', count(*), 19, NULL FROM product_master
    UNION ALL SELECT 'INT_Products', count(*), 6, NULL FROM product_dimension
    UNION ALL SELECT 'INT_Inventory', count(*), 13, ifnull(sum(total_on_hand), 0)::DECIMAL(28, 3)
              FROM inventory_position
    UNION ALL SELECT 'INT_Sales', count(*), 9, ifnull(sum(open_confd_deliv_qty_in_ord_qty_unit), 0) FROM sales_demand
    UNION ALL SELECT 'INT_PurchaseOrders', count(*), 7, ifnull(sum(purchase_order_qty_atp), 0) FROM purchase_supply
    UNION ALL SELECT 'MART_Availability', count(*), 29, ifnull(sum(atp_with_po), 0) FROM availability
) AS models(model_name, row_count, column_count, control_total)
