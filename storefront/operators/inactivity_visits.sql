WITH marked AS (
  SELECT *, created_at - lag(created_at) OVER along > INTERVAL 30 MINUTE AS paused
  FROM (SELECT DISTINCT * FROM website_pageviews)
  WINDOW along AS (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id)
), numbered AS (
  SELECT *, 1 + count(*) FILTER (paused) OVER (
    PARTITION BY website_session_id ORDER BY created_at, website_pageview_id ROWS UNBOUNDED PRECEDING) AS visit_number
  FROM marked
)
SELECT website_session_id,
       visit_number,
       min(created_at) AS started_at,
       max(created_at) AS ended_at,
       count(*) AS pageviews,
       first(pageview_url ORDER BY created_at, website_pageview_id) AS landing_url,
       last(pageview_url ORDER BY created_at, website_pageview_id) AS exit_url
FROM numbered
GROUP BY ALL
