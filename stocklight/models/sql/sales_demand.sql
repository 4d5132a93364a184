-- uses: unrejected_items, sales_line_rows
WITH pairs AS (
    SELECT *, row_number() OVER (PARTITION BY item_row) = 1 AS is_first
    FROM (SELECT *, row_number() OVER () AS item_row FROM unrejected_items)
    LEFT JOIN sales_line_rows USING (sales_order, sales_order_item)
)
SELECT material, plant, storage_location,
       (sum(qty) FILTER (is_first))::DECIMAL(28, 3) AS requested_quantity,
       coalesce(sum(ordered_qty), 0)::DECIMAL(28, 3) AS schedule_line_order_quantity,
       coalesce(sum(confirmed_qty), 0)::DECIMAL(28, 3) AS confd_order_qty_by_matl_avail_check,
       coalesce(sum(delivered_qty), 0)::DECIMAL(28, 3) AS delivered_qty_in_order_qty_unit,
       coalesce(sum(open_qty), 0)::DECIMAL(28, 3) AS open_confd_deliv_qty_in_ord_qty_unit,
       count(*) FILTER (is_first) AS sales_order_item_count
FROM pairs
GROUP BY ALL
