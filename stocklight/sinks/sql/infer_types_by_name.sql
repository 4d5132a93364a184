-- uses: staged_columns, staged_values
SELECT table_name, column_name, ifnull(scalar_type, 'VARCHAR(' || width || ')') AS sql_type,
       count(*) FILTER (scalar_type IS NULL AND length(text) > width) AS too_long_count
FROM (SELECT *, if(regexp_matches(lower(column_name), 'description|name|text'), 1000, 100) AS width FROM staged_columns)
LEFT JOIN staged_values USING (table_name, column_name)
GROUP BY ALL
