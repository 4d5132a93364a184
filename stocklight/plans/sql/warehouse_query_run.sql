-- uses: stage_inbound_delivery AS inbound_delivery_items, availability_from_pages
-- uses: shortage_ranking, backorder_allocation, purchase_net_of_receipts, order_backlog_by_organization
-- uses: audit_references, audit_hierarchy_coverage
SELECT query_name, row_count, ifnull(control_total, 0)::DECIMAL(28, 3) AS control_total
FROM (
    SELECT 'shortage_ranking', count(*), sum(atp_with_po) FROM shortage_ranking
    UNION ALL SELECT 'backorder_allocation', count(*), sum(backorder_qty) FROM backorder_allocation
    UNION ALL SELECT 'purchase_net_of_receipts', count(*), sum(outstanding_qty) FROM purchase_net_of_receipts
    UNION ALL SELECT 'order_backlog_by_organization', count(*), sum(overdue_qty) FROM order_backlog_by_organization
    UNION ALL SELECT 'audit_references', count(*), sum(orphan_rows)::BIGINT FROM audit_references
    UNION ALL SELECT 'audit_hierarchy_coverage', count(*), sum(material_count)::BIGINT FROM audit_hierarchy_coverage
) AS reviews(query_name, row_count, control_total)
