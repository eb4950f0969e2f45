-- Monthly sessions, orders, conversion and revenue per paid source, campaign and ad id.
WITH a AS (
  SELECT year(s.created_at) AS year, month(s.created_at) AS month, s.utm_source, s.utm_campaign, s.utm_content,
         count(DISTINCT s.website_session_id) AS n, count(DISTINCT o.order_id) AS k, sum(o.price_usd) AS rev
  FROM website_sessions s LEFT JOIN web_orders o ON s.website_session_id = o.website_session_id
  WHERE s.utm_source IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, utm_source, utm_campaign, utm_content,
  CAST(n AS BIGINT) AS sessions, CAST(k AS BIGINT) AS orders,
  CAST((2 * CAST(k AS HUGEINT) * 1000000 + n) // (2 * n) AS DOUBLE) / 10000 AS conv_rate_pct,
  CAST(rev AS DECIMAL(22,2)) AS revenue
FROM a
