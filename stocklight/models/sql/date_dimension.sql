SELECT date, date::DATE AS date_short, year(date)::INTEGER AS year, quarter(date)::INTEGER AS quarter,
       month(date)::INTEGER AS month, day(date)::INTEGER AS day, (isodow(date) - 1)::INTEGER AS day_of_week,
       week(date)::INTEGER AS week_of_year, dayname(date) AS day_name, monthname(date) AS month_name,
       (isodow(date) > 5)::INTEGER AS is_weekend, year(date - INTERVAL 3 MONTH)::INTEGER AS fiscal_year,
       (SELECT count(*) FROM sales_orders WHERE creation_date::DATE = date::DATE) AS order_count
FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2040-12-31', INTERVAL 1 DAY) AS days(date)
