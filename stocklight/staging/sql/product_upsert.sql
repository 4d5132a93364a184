-- uses: product_versions
SELECT product, product_type, product_group, is_marked_for_deletion, last_changed_by_user, last_change_date_time,
       CASE WHEN product NOT IN (SELECT product FROM products) THEN 'inserted'
            WHEN page_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS action
FROM product_versions
QUALIFY row_number() OVER (
    PARTITION BY product
    ORDER BY last_change_date_time DESC NULLS LAST, page_id DESC NULLS LAST, position DESC,
             product_type DESC NULLS LAST, product_group DESC NULLS LAST, is_marked_for_deletion DESC NULLS LAST,
             last_changed_by_user DESC NULLS LAST) = 1
