-- uses: page_records
SELECT entity, field, count(*) AS value_count,
       count(*) FILTER (starts_with(record ->> field, '/Date(')) AS date_like_count,
       5 * date_like_count > 4 * value_count AS is_converted,
       if(is_converted, value_count - count(times[field]), 0) AS lost_count,
       if(is_converted, min(times[field]), NULL) AS earliest
FROM (SELECT entity, record, times, unnest(json_keys(record)) AS field FROM page_records WHERE feed = 'full')
WHERE json_type(record -> field) NOT IN ('NULL', 'OBJECT', 'ARRAY')
GROUP BY entity, field
