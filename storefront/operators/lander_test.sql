-- findit / nonbrand sessions in [2012-06-19, 2012-07-29) by landing page '/home' or '/lander-1'.
WITH k AS (
  SELECT website_session_id FROM website_sessions
  WHERE created_at >= TIMESTAMP '2012-06-19 00:00:00' AND created_at < TIMESTAMP '2012-07-29 00:00:00'
    AND utm_source = 'findit' AND utm_campaign = 'nonbrand'
), d AS (SELECT DISTINCT p.* FROM website_pageviews p JOIN k USING (website_session_id)),
f AS (SELECT website_session_id, min(website_pageview_id) AS first_id, count(DISTINCT website_pageview_id) AS n FROM d GROUP BY 1),
l AS (
  SELECT f.website_session_id, d.pageview_url AS landing_url, f.n
  FROM f JOIN d ON d.website_pageview_id = f.first_id
  WHERE d.pageview_url IN ('/home', '/lander-1')
), a AS (
  SELECT l.landing_url, count(DISTINCT l.website_session_id) AS s,
         count(DISTINCT CASE WHEN l.n = 1 THEN l.website_session_id END) AS b,
         count(DISTINCT o.order_id) AS k
  FROM l LEFT JOIN web_orders o ON o.website_session_id = l.website_session_id
  GROUP BY 1
)
SELECT landing_url, CAST(s AS BIGINT) AS sessions, CAST(b AS BIGINT) AS bounced_sessions,
  CAST((2 * CAST(b AS HUGEINT) * 1000000 + s) // (2 * s) AS DOUBLE) / 10000 AS bounce_rate_pct,
  CAST(k AS BIGINT) AS orders,
  CAST((2 * CAST(k AS HUGEINT) * 1000000 + s) // (2 * s) AS DOUBLE) / 10000 AS conv_rate_pct
FROM a
