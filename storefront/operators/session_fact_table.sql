-- One row per session with distinct pageviews, landing and exit url, view times and order measures.
WITH d AS (SELECT DISTINCT * FROM website_pageviews),
p AS (
  SELECT website_session_id, count(*) AS pageviews, min(website_pageview_id) AS first_id,
         max(website_pageview_id) AS last_id, min(created_at) AS first_at, max(created_at) AS last_at
  FROM d GROUP BY 1
), o AS (
  SELECT website_session_id, count(*) AS orders, sum(items_purchased) AS items,
         sum(price_usd) AS revenue, sum(cogs_usd) AS cogs
  FROM web_orders GROUP BY 1
)
SELECT s.*, CAST(coalesce(p.pageviews, 0) AS BIGINT) AS pageviews,
  lp.pageview_url AS landing_url, ep.pageview_url AS exit_url,
  p.first_at AS first_pageview_at, p.last_at AS last_pageview_at,
  CAST(coalesce(o.orders, 0) AS BIGINT) AS orders, CAST(o.items AS BIGINT) AS items,
  CAST(o.revenue AS DECIMAL(22,2)) AS revenue_usd, CAST(o.cogs AS DECIMAL(22,2)) AS cogs_usd
FROM website_sessions s
LEFT JOIN p ON p.website_session_id = s.website_session_id
LEFT JOIN d lp ON lp.website_pageview_id = p.first_id
LEFT JOIN d ep ON ep.website_pageview_id = p.last_id
LEFT JOIN o ON o.website_session_id = s.website_session_id
