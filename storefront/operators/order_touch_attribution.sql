WITH touches AS (
  SELECT o.order_id,
         o.price_usd,
         CASE
           WHEN s.utm_source IS NULL AND s.http_referer IN ('https://www.findit.example', 'https://www.searchly.example')
             THEN 'organic_search'
           WHEN s.utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
           WHEN s.utm_campaign = 'brand' THEN 'paid_brand'
           WHEN s.utm_source IS NULL AND s.http_referer IS NULL THEN 'direct_type_in'
           WHEN s.utm_source = 'chatterbox' THEN 'paid_social'
         END AS channel_group,
         row_number() OVER (PARTITION BY o.order_id ORDER BY s.website_session_id) AS place,
         count(*) OVER (PARTITION BY o.order_id) AS n
  FROM web_orders o
  JOIN website_sessions s ON s.user_id = o.user_id AND s.website_session_id <= o.website_session_id
)
SELECT channel_group,
       count(*) FILTER (place = 1) AS first_touch_orders,
       CAST(coalesce(sum(price_usd) FILTER (place = 1), 0) AS DECIMAL(22, 2)) AS first_touch_usd,
       count(*) FILTER (place = n) AS last_touch_orders,
       CAST(coalesce(sum(price_usd) FILTER (place = n), 0) AS DECIMAL(22, 2)) AS last_touch_usd,
       sum(1.0 / n::DOUBLE) AS linear_orders,
       sum(price_usd::DOUBLE / n) AS linear_usd
FROM touches
GROUP BY channel_group
