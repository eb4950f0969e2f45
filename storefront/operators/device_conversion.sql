-- Joined rows, orders and conversion per device for findit / nonbrand before 2012-05-11.
WITH c AS (
  SELECT s.device_type, CAST(count(s.website_session_id) AS BIGINT) AS n, CAST(count(o.order_id) AS BIGINT) AS k
  FROM website_sessions s LEFT JOIN web_orders o ON s.website_session_id = o.website_session_id
  WHERE s.created_at < TIMESTAMP '2012-05-11 00:00:00' AND s.utm_source = 'findit' AND s.utm_campaign = 'nonbrand'
  GROUP BY 1
)
SELECT device_type, n AS sessions, k AS orders,
       CAST((2 * CAST(k AS HUGEINT) * 1000000 + n) // (2 * n) AS DOUBLE) / 10000 AS conv_rate
FROM c
