-- uses: product_versions
WITH versions AS (
    SELECT product, last_change_date_time AS valid_from, product_type, product_group, is_marked_for_deletion,
           json_array(product_type, product_group, is_marked_for_deletion)::VARCHAR AS state
    FROM product_versions
    WHERE last_change_date_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product, last_change_date_time
        ORDER BY page_id DESC NULLS LAST, position DESC, product_type DESC NULLS LAST, product_group DESC NULLS LAST,
                 is_marked_for_deletion DESC NULLS LAST) = 1
), starts AS (
    SELECT * FROM versions QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product ORDER BY valid_from)
)
SELECT product, valid_from, lead(valid_from) OVER (PARTITION BY product ORDER BY valid_from) AS valid_to,
       product_type, product_group, is_marked_for_deletion, valid_to IS NULL AS is_current
FROM starts
