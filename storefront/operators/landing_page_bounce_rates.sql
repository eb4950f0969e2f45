-- Monthly sessions and bounce rate per landing page (the url of the session's least pageview id).
WITH d AS (SELECT DISTINCT * FROM website_pageviews),
f AS (SELECT website_session_id, min(website_pageview_id) AS first_id, count(DISTINCT website_pageview_id) AS n FROM d GROUP BY 1),
l AS (
  SELECT f.website_session_id, d.pageview_url AS landing_url, d.created_at, f.n
  FROM f JOIN d ON d.website_pageview_id = f.first_id
), a AS (
  SELECT year(created_at) AS year, month(created_at) AS month, landing_url,
         count(*) AS s, count(CASE WHEN n = 1 THEN 1 END) AS b
  FROM l GROUP BY 1, 2, 3
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, landing_url,
  CAST(s AS BIGINT) AS sessions, CAST(b AS BIGINT) AS bounced_sessions,
  CAST((2 * CAST(b AS HUGEINT) * 1000000 + s) // (2 * s) AS DOUBLE) / 10000 AS bounce_rate_pct
FROM a
