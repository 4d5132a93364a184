-- uses: staged_records, record_leaves, profit_center_names
WITH members AS (
    SELECT frame_name, page_id, position FROM staged_records
    UNION ALL
    SELECT entity[3:], page_id, position FROM page_records WHERE feed = 'full' AND entity LIKE 'A_ProfitCenter%'
), fields AS (
    SELECT frame_name, list(DISTINCT field) AS names
    FROM members JOIN record_leaves USING (page_id, position)
    GROUP BY frame_name
), frames AS (
    SELECT frame_name, coalesce(len(names), 0) AS sent,
           if(regexp_matches(frame_name, '^(Sales|Billing)') AND names IS NOT NULL,
              len([n FOR n IN names IF n LIKE '%Time'])
              + len([n FOR n IN names IF n LIKE '%Date' AND list_contains(names, n[:-5] || 'Time')
                                         AND NOT list_contains(names, n || 'Time')]), 0) AS added
    FROM (SELECT frame_name FROM staging_sources WHERE frame_name IS NOT NULL
          UNION ALL VALUES ('ProfitCenter'), ('ProfitCenterText'))
    LEFT JOIN fields USING (frame_name)
)
SELECT frame_name,
       if(frame_name = 'ProfitCenter', (SELECT count(*) FROM profit_center_names),
          (SELECT count(*) FROM members m WHERE m.frame_name = f.frame_name)) AS row_count,
       (sent + added + if(frame_name = 'ProfitCenter', 2, 0))::INTEGER AS column_count,
       added::INTEGER AS added_columns
FROM frames f
