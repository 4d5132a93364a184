SELECT nullif(COLUMNS(*), '') FROM product_descriptions
