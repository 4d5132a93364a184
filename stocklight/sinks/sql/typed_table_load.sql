SELECT *,
       if(length(product) > 100 OR length(language_code) > 100 OR length(product_description) > 1000,
          'rejects', 'table') AS destination
FROM product_descriptions
