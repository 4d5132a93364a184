SELECT DISTINCT rtrim(p.product, ' ') AS product, nullif(rtrim(product_old_id, ' '), '') AS old_id FROM products p
