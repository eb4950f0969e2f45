SELECT website_session_id,
       row_number() OVER along AS view_number,
       website_pageview_id,
       created_at,
       pageview_url,
       date_diff('microsecond', created_at, lead(created_at) OVER along) / 1e6 AS seconds_to_next
FROM (SELECT DISTINCT * FROM website_pageviews)
WINDOW along AS (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id)
ORDER BY website_session_id, view_number
