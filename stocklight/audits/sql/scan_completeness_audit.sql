-- uses: opened_responses
WITH present AS (
    SELECT scan_id, page_no, arg_min(len(records), page_id) AS size
    FROM opened_responses WHERE records IS NOT NULL GROUP BY ALL
), pages AS (
    SELECT scan_id, count(*) AS present_pages, sum(size) AS record_count, list(page_no) AS numbers,
           min(page_no) FILTER (size = 0) AS first_empty
    FROM present GROUP BY ALL
), scans AS (
    SELECT *, ifnull([n FOR n IN range(1, present_pages + 2) IF NOT list_contains(numbers, n)][1], 1) AS first_missing
    FROM (SELECT scan_id, min(entity) AS entity, count(*) AS responses, count(*) - count(records) AS failed_responses
          FROM opened_responses GROUP BY ALL)
    LEFT JOIN pages USING (scan_id)
)
SELECT scan_id, entity, responses, failed_responses, ifnull(present_pages, 0) AS present_pages,
       ifnull(record_count, 0)::BIGINT AS record_count, ifnull(first_empty < first_missing, false) AS is_complete,
       if(is_complete, NULL, first_missing)::INTEGER AS resume_page_no
FROM scans
