SELECT website_session_id,
       count(DISTINCT website_pageview_id) AS cart_views,
       min(created_at) AS first_cart_at,
       max(created_at) AS last_cart_at
FROM website_pageviews
WHERE pageview_url = '/cart'
  AND website_session_id NOT IN (SELECT website_session_id FROM web_orders)
GROUP BY website_session_id
