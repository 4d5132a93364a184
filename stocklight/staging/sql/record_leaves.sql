-- uses: page_records
-- Every value of every record that is not an object, under its dotted name.
WITH RECURSIVE members AS (
    SELECT feed, entity, page_id, position, NULL::VARCHAR AS field, record AS value
    FROM page_records
    UNION ALL
    SELECT feed, entity, page_id, position, concat_ws('.', field, step), value -> ('/' || step)
    FROM (SELECT *, unnest(json_keys(value)) AS step FROM members WHERE json_type(value) = 'OBJECT')
)
SELECT * EXCLUDE (value), coalesce(json_type(value), 'NULL') AS kind, value ->> '$' AS text
FROM members
WHERE field IS NOT NULL AND json_type(value) IS DISTINCT FROM 'OBJECT'
