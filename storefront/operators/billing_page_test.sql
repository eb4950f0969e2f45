-- Sessions seeing '/billing' or '/billing-2' first in [2012-09-10, 2012-11-10), and those that then ordered.
WITH b AS (
  SELECT website_session_id, website_pageview_id, pageview_url FROM website_pageviews
  WHERE pageview_url IN ('/billing', '/billing-2')
    AND created_at >= TIMESTAMP '2012-09-10 00:00:00' AND created_at < TIMESTAMP '2012-11-10 00:00:00'
), f AS (
  SELECT b.website_session_id, b.pageview_url AS billing_version, b.website_pageview_id AS first_id
  FROM b JOIN (SELECT website_session_id, min(website_pageview_id) AS m FROM b GROUP BY 1) m
    ON m.website_session_id = b.website_session_id AND m.m = b.website_pageview_id
), c AS (
  SELECT DISTINCT f.website_session_id, f.billing_version,
         EXISTS (SELECT 1 FROM website_pageviews t WHERE t.website_session_id = f.website_session_id
                 AND t.pageview_url = '/thank-you-for-your-order' AND t.website_pageview_id > f.first_id) AS converted
  FROM f
), a AS (SELECT billing_version, count(*) AS s, count(CASE WHEN converted THEN 1 END) AS k FROM c GROUP BY 1)
SELECT billing_version, CAST(s AS BIGINT) AS sessions, CAST(k AS BIGINT) AS orders,
  CAST((2 * CAST(k AS HUGEINT) * 1000000 + s) // (2 * s) AS DOUBLE) / 10000 AS billing_to_order_pct
FROM a
