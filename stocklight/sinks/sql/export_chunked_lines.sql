-- The lines of the chunked export; which file a line is in is left open.
SELECT array_to_string([
           if(regexp_matches(field, '[|"]'), '"' || replace(field, '"', '""') || '"', field)
           FOR field IN [regexp_replace(ifnull(value, ''), '[\r\n]', ' ', 'g') FOR value IN fields]
       ], '|') AS line
FROM (SELECT [*COLUMNS(*)] AS fields FROM sales_order_items)
