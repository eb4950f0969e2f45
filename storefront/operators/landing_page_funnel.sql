-- Whole-history funnel per landing page (url of the session's least pageview id): sessions, and how many ever viewed
-- the listing page, a product page, the cart, shipping, either billing page and the order confirmation page.
WITH d AS (SELECT DISTINCT website_pageview_id, website_session_id, pageview_url FROM website_pageviews),
f AS (SELECT website_session_id, min(website_pageview_id) AS first_id FROM d GROUP BY 1),
l AS (SELECT f.website_session_id, d.pageview_url AS landing_url FROM f JOIN d ON d.website_pageview_id = f.first_id),
s AS (
  SELECT website_session_id,
    max(CASE WHEN pageview_url = '/products' THEN 1 ELSE 0 END) AS p1,
    max(CASE WHEN pageview_url IN (SELECT page_url FROM products) THEN 1 ELSE 0 END) AS p2,
    max(CASE WHEN pageview_url = '/cart' THEN 1 ELSE 0 END) AS p3,
    max(CASE WHEN pageview_url = '/shipping' THEN 1 ELSE 0 END) AS p4,
    max(CASE WHEN pageview_url IN ('/billing', '/billing-2') THEN 1 ELSE 0 END) AS p5,
    max(CASE WHEN pageview_url = '/thank-you-for-your-order' THEN 1 ELSE 0 END) AS p6
  FROM d GROUP BY 1
), a AS (
  SELECT l.landing_url, count(*) AS n, sum(p1) AS p1, sum(p2) AS p2, sum(p3) AS p3, sum(p4) AS p4, sum(p5) AS p5, sum(p6) AS p6
  FROM l JOIN s ON l.website_session_id = s.website_session_id GROUP BY 1
)
SELECT landing_url, CAST(n AS BIGINT) AS sessions, CAST(p1 AS BIGINT) AS to_products,
  CAST(p2 AS BIGINT) AS to_product_page, CAST(p3 AS BIGINT) AS to_cart, CAST(p4 AS BIGINT) AS to_shipping,
  CAST(p5 AS BIGINT) AS to_billing, CAST(p6 AS BIGINT) AS to_thankyou,
  CAST((2 * CAST(p6 AS HUGEINT) * 1000000 + n) // (2 * n) AS DOUBLE) / 10000 AS conv_rate_pct
FROM a
