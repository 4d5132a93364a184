-- uses: staged_columns, staged_values
SELECT table_name, column_name, count(nullif(text, '')) AS filled_count,
       filled_count = 0 AND table_name IN (SELECT table_name FROM staged_values) AS is_dropped
FROM staged_columns LEFT JOIN staged_values USING (table_name, column_name)
GROUP BY table_name, column_name
