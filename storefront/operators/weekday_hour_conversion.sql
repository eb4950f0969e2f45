-- Sessions, orders and conversion per weekday (Monday 0) and hour of session start.
WITH a AS (
  SELECT isodow(s.created_at) - 1 AS wkday, hour(s.created_at) AS hr,
         count(DISTINCT s.website_session_id) AS n, count(DISTINCT o.order_id) AS k
  FROM website_sessions s LEFT JOIN web_orders o ON s.website_session_id = o.website_session_id
  GROUP BY 1, 2
)
SELECT CAST(wkday AS INTEGER) AS wkday, CAST(hr AS INTEGER) AS hr, CAST(n AS BIGINT) AS sessions,
  CAST(k AS BIGINT) AS orders,
  CAST((2 * CAST(k AS HUGEINT) * 1000000 + n) // (2 * n) AS DOUBLE) / 10000 AS conv_rate_pct
FROM a
