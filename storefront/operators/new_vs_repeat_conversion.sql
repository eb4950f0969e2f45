-- New versus repeat sessions in [2014-01-01, 2014-11-08): sessions, orders, conversion, revenue per session.
WITH a AS (
  SELECT s.is_repeat_session, count(DISTINCT s.website_session_id) AS n, count(DISTINCT o.order_id) AS k,
         sum(o.price_usd) AS rev
  FROM website_sessions s LEFT JOIN web_orders o ON s.website_session_id = o.website_session_id
  WHERE s.created_at < TIMESTAMP '2014-11-08 00:00:00' AND s.created_at >= TIMESTAMP '2014-01-01 00:00:00'
  GROUP BY 1
)
SELECT is_repeat_session, CAST(n AS BIGINT) AS sessions, CAST(k AS BIGINT) AS orders,
  CAST((2 * CAST(k AS HUGEINT) * 1000000 + n) // (2 * n) AS DOUBLE) / 10000 AS conv_rate_pct,
  CAST(rev AS DECIMAL(22,2)) AS total_revenue,
  CASE WHEN rev IS NULL THEN NULL ELSE CAST((2 * CAST(rev * 100 AS HUGEINT) * 1000000 + 100 * n) // (200 * n) AS DOUBLE) / 1000000 END AS rev_per_session
FROM a
