-- Orders, revenue and margin per month of order time in 2012.
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month,
       CAST(count(order_id) AS BIGINT) AS number_of_sales,
       CAST(sum(price_usd) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(price_usd - cogs_usd) AS DECIMAL(23,2)) AS total_margin
FROM web_orders
WHERE year(created_at) = 2012
GROUP BY 1, 2
