-- uses: staged_columns, staged_values
SELECT table_name, column_name, (max(length(text)) FILTER (scalar_type IS NULL))::INTEGER AS longest,
       CASE WHEN scalar_type IS NOT NULL THEN scalar_type
            WHEN longest IS NULL THEN 'VARCHAR(70)'
            WHEN longest + 20 > 1000 THEN 'VARCHAR(MAX)'
            ELSE 'VARCHAR(' || greatest(longest + 20, 50) || ')' END AS sql_type
FROM staged_columns LEFT JOIN staged_values USING (table_name, column_name)
GROUP BY table_name, column_name, scalar_type
