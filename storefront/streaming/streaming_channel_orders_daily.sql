-- Orders and revenue per order date and channel group of the order's session.
SELECT CAST(o.created_at AS DATE) AS order_date,
  CASE
    WHEN s.utm_source IS NULL AND s.http_referer IN ('https://www.findit.example', 'https://www.searchly.example') THEN 'organic_search'
    WHEN s.utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
    WHEN s.utm_campaign = 'brand' THEN 'paid_brand'
    WHEN s.utm_source IS NULL AND s.http_referer IS NULL THEN 'direct_type_in'
    WHEN s.utm_source = 'chatterbox' THEN 'paid_social'
  END AS channel_group,
  CAST(count(*) AS BIGINT) AS orders, CAST(sum(o.price_usd) AS DECIMAL(22,2)) AS revenue_usd
FROM web_orders o JOIN website_sessions s ON s.website_session_id = o.website_session_id
GROUP BY 1, 2
