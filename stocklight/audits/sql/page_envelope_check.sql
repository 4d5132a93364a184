-- uses: opened_responses
SELECT page_id, entity,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN records IS NULL
            THEN if(regexp_matches(entity, '^A_(Product|Billing)'), 'envelope_missing', 'treated_as_end')
            WHEN len(records) = 0 THEN 'end' ELSE 'data' END AS verdict,
       len(records)::INTEGER AS record_count
FROM opened_responses
