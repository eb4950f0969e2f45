-- Per channel group: sessions with pageviews, mean distinct pageviews and mean seconds on site.
WITH p AS (
  SELECT website_session_id, count(DISTINCT website_pageview_id) AS n,
         epoch_us(max(created_at)) - epoch_us(min(created_at)) AS us
  FROM website_pageviews GROUP BY 1
), a AS (
  SELECT CASE
    WHEN s.utm_source IS NULL AND s.http_referer IN ('https://www.findit.example', 'https://www.searchly.example') THEN 'organic_search'
    WHEN s.utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
    WHEN s.utm_campaign = 'brand' THEN 'paid_brand'
    WHEN s.utm_source IS NULL AND s.http_referer IS NULL THEN 'direct_type_in'
    WHEN s.utm_source = 'chatterbox' THEN 'paid_social'
  END AS channel_group, count(*) AS s, sum(p.n) AS pv, sum(p.us) AS us
  FROM website_sessions s JOIN p ON p.website_session_id = s.website_session_id
  GROUP BY 1
)
SELECT channel_group, CAST(s AS BIGINT) AS sessions,
  CAST((2 * CAST(pv AS HUGEINT) * 10000 + s) // (2 * s) AS DOUBLE) / 10000 AS avg_pageviews,
  CAST((2 * CAST(us AS HUGEINT) * 10000 + s * 1000000) // (2 * s * 1000000) AS DOUBLE) / 10000 AS avg_duration_seconds
FROM a
