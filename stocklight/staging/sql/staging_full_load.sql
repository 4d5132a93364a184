-- uses: staged_records, record_leaves, listed_fields
WITH fields AS (
    SELECT table_name, field, 5 * count_if(starts_with(text, '/Date(')) > 4 * count(text) AS is_timestamp
    FROM staged_records JOIN record_leaves USING (page_id, position)
    WHERE NOT regexp_matches(field, '__metadata|__deferred')
      AND (table_name NOT LIKE 'STG_Product%' OR (table_name, field) IN (SELECT (table_name, field) FROM listed_fields))
    GROUP BY table_name, field
)
SELECT table_name,
       (SELECT count(*) FROM staged_records r WHERE r.table_name = s.table_name) AS row_count,
       (SELECT count(*) FROM fields f WHERE f.table_name = s.table_name)::INTEGER AS column_count,
       (SELECT count(*) FROM fields f WHERE f.table_name = s.table_name AND is_timestamp)::INTEGER AS timestamp_columns
FROM staging_sources s
