-- The fields of each record of a hierarchy file whose columns are in the usual order.
SELECT [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS fields
FROM hierarchy_csv_lines
WHERE line_text <> ''
QUALIFY row_number() OVER (ORDER BY line_no) > 1
