-- Every response, with its array of records if it is good.
SELECT *,
       CASE WHEN http_status = 200 AND json_type(document, '$.d.results') = 'ARRAY'
            THEN json_extract(document, '$.d.results[*]') END AS records
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM odata_pages)
