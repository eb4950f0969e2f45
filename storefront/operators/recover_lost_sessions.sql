WITH lost AS (
  SELECT website_session_id FROM website_pageviews
  UNION
  SELECT website_session_id FROM web_orders
  EXCEPT
  SELECT website_session_id FROM website_sessions
),
views AS (
  SELECT website_session_id, min(created_at) AS at, count(DISTINCT website_pageview_id) AS pageviews,
         min(website_pageview_id) AS landing_id
  FROM website_pageviews GROUP BY ALL
),
buys AS (
  SELECT website_session_id, min(created_at) AS at, count(*) AS orders, sum(price_usd) AS revenue, min(order_id) AS order_id
  FROM web_orders GROUP BY ALL
),
joined AS (
  SELECT website_session_id, least(v.at, b.at) AS created_at,
         (SELECT any_value(user_id) FROM web_orders o WHERE o.order_id = b.order_id) AS user_id,
         (SELECT min(pageview_url) FROM website_pageviews p WHERE p.website_pageview_id = v.landing_id) AS landing_url,
         coalesce(pageviews, 0) AS pageviews, coalesce(orders, 0) AS orders, revenue::DECIMAL(22, 2) AS revenue_usd
  FROM lost LEFT JOIN views v USING (website_session_id) LEFT JOIN buys b USING (website_session_id)
),
visits AS (
  SELECT user_id, website_session_id FROM website_sessions
  UNION ALL
  SELECT user_id, website_session_id FROM joined
)
SELECT website_session_id, created_at, user_id,
       CASE WHEN user_id IS NOT NULL THEN
         EXISTS (SELECT 1 FROM visits v WHERE v.user_id = j.user_id AND v.website_session_id < j.website_session_id)::INT
       END AS is_repeat_session,
       landing_url, pageviews, orders, revenue_usd
FROM joined j
