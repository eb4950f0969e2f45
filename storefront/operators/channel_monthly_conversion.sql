-- Monthly sessions, orders, conversion and revenue per channel group over the whole history.
WITH a AS (
  SELECT year(s.created_at) AS year, month(s.created_at) AS month, CASE
    WHEN s.utm_source IS NULL AND s.http_referer IN ('https://www.findit.example', 'https://www.searchly.example') THEN 'organic_search'
    WHEN s.utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
    WHEN s.utm_campaign = 'brand' THEN 'paid_brand'
    WHEN s.utm_source IS NULL AND s.http_referer IS NULL THEN 'direct_type_in'
    WHEN s.utm_source = 'chatterbox' THEN 'paid_social'
  END AS channel_group,
         count(DISTINCT s.website_session_id) AS n, count(DISTINCT o.order_id) AS k, sum(o.price_usd) AS rev
  FROM website_sessions s LEFT JOIN web_orders o ON s.website_session_id = o.website_session_id
  GROUP BY 1, 2, 3
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, channel_group,
  CAST(n AS BIGINT) AS sessions, CAST(k AS BIGINT) AS orders,
  CAST((2 * CAST(k AS HUGEINT) * 1000000 + n) // (2 * n) AS DOUBLE) / 10000 AS conv_rate_pct,
  CAST(rev AS DECIMAL(22,2)) AS revenue,
  CASE WHEN rev IS NULL THEN NULL ELSE CAST((2 * CAST(rev * 100 AS HUGEINT) * 1000000 + 100 * n) // (200 * n) AS DOUBLE) / 1000000 END AS revenue_per_session
FROM a
