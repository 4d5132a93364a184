SELECT sales_order, rtrim(sales_organization, ' ') AS sales_organization, rtrim(sold_to_party, ' ') AS sold_to_party,
       creation_date::DATE AS order_day, requested_delivery_date::DATE AS wanted_day,
       rtrim(overall_total_delivery_status, ' ') AS status, rtrim(transaction_currency, ' ') AS transaction_currency
FROM sales_orders
