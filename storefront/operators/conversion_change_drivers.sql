WITH labelled AS (
  SELECT website_session_id,
         date_trunc('month', created_at)::DATE AS month,
         CASE
           WHEN utm_source IS NULL AND http_referer IN ('https://www.findit.example', 'https://www.searchly.example')
             THEN 'organic_search'
           WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
           WHEN utm_campaign = 'brand' THEN 'paid_brand'
           WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
           WHEN utm_source = 'chatterbox' THEN 'paid_social'
         END AS channel_group,
         device_type
  FROM website_sessions
),
segments AS (
  SELECT month, channel_group, device_type, count(DISTINCT website_session_id) AS s, count(order_id) AS o
  FROM labelled LEFT JOIN web_orders USING (website_session_id)
  GROUP BY ALL
),
months AS (
  SELECT month, sum(s)::DOUBLE AS s, sum(o)::DOUBLE AS o FROM segments GROUP BY month
),
steps AS (
  SELECT b.month, a.month AS before, a.s AS s0, b.s AS s1, a.o / a.s AS t0, b.o / b.s AS t1
  FROM months b JOIN months a ON a.month = (SELECT max(m.month) FROM months m WHERE m.month < b.month)
),
present AS (
  SELECT DISTINCT p.*, g.channel_group, g.device_type FROM steps p JOIN segments g ON g.month IN (p.month, p.before)
),
rates AS (
  SELECT p.*, coalesce(b.s, 0) AS sessions, coalesce(b.o, 0) AS orders,
         coalesce(a.s, 0) / s0 AS p0, coalesce(b.s, 0) / s1 AS p1,
         coalesce(a.o / a.s, b.o / b.s) AS r0, coalesce(b.o / b.s, a.o / a.s) AS r1
  FROM present p
  LEFT JOIN segments a ON a.month = p.before AND a.channel_group IS NOT DISTINCT FROM p.channel_group
                      AND a.device_type IS NOT DISTINCT FROM p.device_type
  LEFT JOIN segments b ON b.month = p.month AND b.channel_group IS NOT DISTINCT FROM p.channel_group
                      AND b.device_type IS NOT DISTINCT FROM p.device_type
)
SELECT month, channel_group, device_type, sessions, orders,
       round(50 * (p1 - p0) * (r0 + r1 - t0 - t1), 6) AS mix_effect_pp,
       round(50 * (r1 - r0) * (p0 + p1), 6) AS rate_effect_pp
FROM rates
