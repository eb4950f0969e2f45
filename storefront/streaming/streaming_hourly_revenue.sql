-- Orders, items, revenue and margin per clock hour of order time.
SELECT CAST(date_trunc('hour', created_at) AS TIMESTAMP) AS window_start, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(items_purchased) AS BIGINT) AS items, CAST(sum(price_usd) AS DECIMAL(22,2)) AS revenue_usd,
       CAST(sum(price_usd - cogs_usd) AS DECIMAL(23,2)) AS margin_usd
FROM web_orders GROUP BY 1
