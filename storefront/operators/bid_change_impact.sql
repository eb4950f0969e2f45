-- Paid nonbrand findit sessions in [2012-04-15, 2012-06-24), before and after 2012-05-20, per device: orders, conversion, revenue.
WITH a AS (
  SELECT CASE WHEN s.created_at < TIMESTAMP '2012-05-20 00:00:00' THEN 'A. Pre_Bid_Change'
              WHEN s.created_at >= TIMESTAMP '2012-05-20 00:00:00' THEN 'B. Post_Bid_Change' END AS time_period,
         s.device_type,
         count(DISTINCT s.website_session_id) AS n, count(DISTINCT o.order_id) AS k, sum(o.price_usd) AS rev
  FROM website_sessions s LEFT JOIN web_orders o ON o.website_session_id = s.website_session_id
  WHERE s.created_at >= TIMESTAMP '2012-04-15 00:00:00' AND s.created_at < TIMESTAMP '2012-06-24 00:00:00'
    AND s.utm_source = 'findit' AND s.utm_campaign = 'nonbrand'
  GROUP BY 1, 2
)
SELECT time_period, device_type, CAST(n AS BIGINT) AS sessions, CAST(k AS BIGINT) AS orders,
  CAST((2 * CAST(k AS HUGEINT) * 1000000 + n) // (2 * n) AS DOUBLE) / 10000 AS conv_rate_pct,
  CAST(rev AS DECIMAL(22,2)) AS revenue,
  CASE WHEN rev IS NULL THEN NULL ELSE CAST((2 * CAST(rev * 100 AS HUGEINT) * 1000000 + 100 * n) // (200 * n) AS DOUBLE) / 1000000 END AS revenue_per_session
FROM a
