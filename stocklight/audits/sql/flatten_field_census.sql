-- uses: page_records, record_leaves
SELECT feed, entity, field, count(*) FILTER (kind <> 'NULL') AS filled_count,
       count(*) FILTER (kind = 'NULL') AS null_count, records - count(*) AS absent_count,
       regexp_matches(field, '__metadata|__deferred') AS is_protocol
FROM record_leaves JOIN (SELECT feed, entity, count(*) AS records FROM page_records GROUP BY ALL) USING (feed, entity)
GROUP BY feed, entity, field, records
