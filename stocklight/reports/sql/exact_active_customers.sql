-- uses: unrejected_items, order_headers
SELECT plant, period_kind,
       CASE period_kind WHEN 'month' THEN date_trunc('month', order_day)::DATE
                        WHEN 'fiscal_year' THEN make_date(year(order_day - INTERVAL 3 MONTH), 4, 1) END AS period_start,
       count(DISTINCT sold_to_party) AS customers
FROM (SELECT *, unnest(['month', 'fiscal_year', 'all']) AS period_kind
      FROM unrejected_items JOIN order_headers USING (sales_order))
WHERE plant <> '' AND sold_to_party <> '' AND order_day IS NOT NULL
GROUP BY ALL
