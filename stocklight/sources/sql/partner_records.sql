-- The counted records of the partner master's full feed.
SELECT entity, scan_id, page_no, unnest(range(len(records))) AS position, unnest(records) AS record
FROM (
    SELECT DISTINCT ON (scan_id, page_no) *, json_extract(document, '$.d.results[*]') AS records
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM partner_pages)
    WHERE feed = 'full' AND http_status = 200 AND json_type(document, '$.d.results') = 'ARRAY'
    ORDER BY page_id
)
