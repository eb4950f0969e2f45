-- Per page url: distinct views, sessions whose greatest pageview id has that url, and exits as a percentage of views.
WITH d AS (SELECT DISTINCT website_pageview_id, website_session_id, pageview_url FROM website_pageviews),
v AS (SELECT pageview_url, count(*) AS views FROM d GROUP BY 1),
l AS (SELECT website_session_id, max(website_pageview_id) AS last_id FROM d GROUP BY 1),
e AS (SELECT d.pageview_url, count(*) AS exits FROM l JOIN d ON d.website_pageview_id = l.last_id GROUP BY 1)
SELECT v.pageview_url, CAST(v.views AS BIGINT) AS views, CAST(coalesce(e.exits, 0) AS BIGINT) AS exits,
  CAST((2 * CAST(coalesce(e.exits, 0) AS HUGEINT) * 1000000 + v.views) // (2 * v.views) AS DOUBLE) / 10000 AS exit_rate_pct
FROM v LEFT JOIN e ON v.pageview_url IS NOT DISTINCT FROM e.pageview_url
