WITH cut AS (
  SELECT website_session_id,
         website_pageview_id,
         rtrim(trim(regexp_replace(lower(pageview_url), '[?#].*$', '', 's'), ' '), '/') AS page
  FROM website_pageviews
  WHERE pageview_url IS NOT NULL
),
ranked AS (
  SELECT website_session_id,
         website_pageview_id,
         CASE page WHEN '' THEN '/' ELSE page END AS page,
         row_number() OVER (PARTITION BY website_session_id, page ORDER BY website_pageview_id) AS nth
  FROM cut
),
routes AS (
  SELECT website_session_id, string_agg(page, ' > ' ORDER BY website_pageview_id) AS route
  FROM ranked
  WHERE nth = 1
  GROUP BY website_session_id
)
SELECT route,
       count(DISTINCT r.website_session_id) AS sessions,
       count(order_id) AS orders,
       round(100.0 * count(order_id)::DECIMAL(18, 0) / count(DISTINCT r.website_session_id), 4)::DOUBLE AS conv_rate_pct,
       sum(price_usd)::DECIMAL(22, 2) AS revenue_usd
FROM routes r
LEFT JOIN web_orders o USING (website_session_id)
GROUP BY route
