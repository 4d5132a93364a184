-- uses: opened_responses
-- The records of all good responses. "times" holds each field decoded as a service date.
SELECT *,
       map(json_keys(record),
           [CASE WHEN ms <= 253402300799999 THEN epoch_ms(ms) END
            FOR ms IN [try_cast(regexp_extract(record ->> field, '^/Date\((\d+)', 1) AS BIGINT)
                       FOR field IN json_keys(record)]]) AS times
FROM (
    SELECT feed, entity, scan_id, page_no, page_id, is_first_delivery,
           unnest(range(len(records))) AS position, unnest(records) AS record
    FROM (
        SELECT *, page_id = min(page_id) OVER (PARTITION BY scan_id, page_no) AS is_first_delivery
        FROM opened_responses
        WHERE records IS NOT NULL
    )
)
