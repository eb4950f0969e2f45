-- Monthly joined rows, orders, conversion, revenue per session and product 1 / 2 orders in (2012-04-01, 2013-04-01).
WITH a AS (
  SELECT year(s.created_at) AS year, month(s.created_at) AS month,
         count(s.website_session_id) AS n, count(o.order_id) AS k, sum(o.price_usd) AS rev,
         count(DISTINCT s.website_session_id) AS ds,
         count(DISTINCT CASE WHEN o.primary_product_id = 1 THEN o.order_id END) AS p1,
         count(DISTINCT CASE WHEN o.primary_product_id = 2 THEN o.order_id END) AS p2
  FROM website_sessions s LEFT JOIN web_orders o ON s.website_session_id = o.website_session_id
  WHERE s.created_at < TIMESTAMP '2013-04-01 00:00:00' AND s.created_at > TIMESTAMP '2012-04-01 00:00:00'
  GROUP BY 1, 2
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(n AS BIGINT) AS sessions, CAST(k AS BIGINT) AS orders,
       CAST((2 * CAST(k AS HUGEINT) * 1000000 + n) // (2 * n) AS DOUBLE) / 10000 AS conv_rate_perc,
       CAST(rev AS DECIMAL(22,2)) AS total_revenue,
       CASE WHEN rev IS NULL THEN NULL
            ELSE CAST((2 * CAST(rev * 100 AS HUGEINT) * 1000000 + 100 * ds) // (200 * ds) AS DOUBLE) / 1000000 END AS revenue_per_session,
       CAST(p1 AS BIGINT) AS product_1_orders, CAST(p2 AS BIGINT) AS product_2_orders
FROM a
