WITH labelled AS (
  SELECT created_at::DATE AS session_date,
         CASE
           WHEN utm_source IS NULL AND http_referer IN ('https://www.findit.example', 'https://www.searchly.example')
             THEN 'organic_search'
           WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
           WHEN utm_campaign = 'brand' THEN 'paid_brand'
           WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
           WHEN utm_source = 'chatterbox' THEN 'paid_social'
         END AS channel_group
  FROM website_sessions
),
calendar AS (
  SELECT unnest(generate_series(min(session_date), max(session_date), INTERVAL 1 DAY))::DATE AS session_date
  FROM labelled
),
grid AS (
  SELECT c.session_date, g.channel_group, count(l.session_date) AS sessions
  FROM calendar c
  CROSS JOIN (SELECT DISTINCT channel_group FROM labelled) g
  LEFT JOIN labelled l ON l.session_date = c.session_date AND l.channel_group IS NOT DISTINCT FROM g.channel_group
  GROUP BY ALL
),
compared AS (
  SELECT d.session_date, d.channel_group, d.sessions, median(p.sessions) AS expected_sessions
  FROM grid d
  JOIN grid p
    ON p.channel_group IS NOT DISTINCT FROM d.channel_group
   AND d.session_date - p.session_date IN (7, 14, 21, 28, 35, 42, 49, 56)
  GROUP BY ALL
  HAVING count(*) = 8
)
SELECT session_date, channel_group, sessions, expected_sessions,
       (sessions - expected_sessions) / sqrt(greatest(expected_sessions, 1)) AS surprise
FROM compared
