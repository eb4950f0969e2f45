-- One row: joined session-order rows, orders and conversion for findit / nonbrand before 2012-04-14.
WITH j AS (
  SELECT s.website_session_id, o.order_id
  FROM website_sessions s LEFT JOIN web_orders o ON s.website_session_id = o.website_session_id
  WHERE s.created_at < TIMESTAMP '2012-04-14 00:00:00'
    AND s.utm_source = 'findit' AND s.utm_campaign = 'nonbrand'
), c AS (SELECT CAST(count(website_session_id) AS BIGINT) AS n, CAST(count(order_id) AS BIGINT) AS k FROM j)
SELECT n AS sessions, k AS orders,
       CASE WHEN n = 0 THEN NULL ELSE CAST((2 * CAST(k AS HUGEINT) * 1000000 + n) // (2 * n) AS DOUBLE) / 10000 END AS conv_rate
FROM c
