-- uses: page_records
SELECT c.record ->> 'ProfitCenter' AS profit_center,
       c.record ->> 'ControllingArea' AS controlling_area,
       t.record ->> 'ProfitCenterName' AS profit_center_name,
       t.record ->> 'ProfitCenterLongName' AS profit_center_long_name,
       count(*) OVER (PARTITION BY profit_center) AS rows_for_center
FROM (SELECT record FROM page_records WHERE feed = 'full' AND entity = 'A_ProfitCenter') c
LEFT JOIN (SELECT record FROM page_records WHERE feed = 'full' AND entity = 'A_ProfitCenterText') t
       ON (c.record ->> 'ProfitCenter') IS NOT DISTINCT FROM (t.record ->> 'ProfitCenter')
