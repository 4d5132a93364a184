-- uses: staged_records
-- Billing records. "days" holds each field decoded the lenient way that applies to names ending in Date.
SELECT table_name, record,
       map(json_keys(record), [
           CASE WHEN contains(text, '/Date')
                THEN CASE WHEN try_cast(regexp_extract(text, '\d+') AS BIGINT) <= 253402300799999
                          THEN epoch_ms(regexp_extract(text, '\d+')::BIGINT) END
                WHEN regexp_matches(text, '^\d{4}-\d\d-\d\d') THEN try_cast(text AS TIMESTAMP) END
           FOR text IN [record ->> field FOR field IN json_keys(record)]]) AS days,
       list_sum([try_cast(regexp_extract(record ->> 'CreationTime', '^PT(\d+)H(\d+)M(\d+)S$', 1) AS BIGINT) * 3600,
                 try_cast(regexp_extract(record ->> 'CreationTime', '^PT(\d+)H(\d+)M(\d+)S$', 2) AS BIGINT) * 60,
                 try_cast(regexp_extract(record ->> 'CreationTime', '^PT(\d+)H(\d+)M(\d+)S$', 3) AS BIGINT)
                ])::BIGINT AS creation_time_seconds
FROM staged_records
WHERE table_name LIKE 'STG_Billing%'
