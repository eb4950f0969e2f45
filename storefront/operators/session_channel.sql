-- Channel group of every session by the ordered rules; NULL when none matches.
SELECT website_session_id,
  CASE
    WHEN utm_source IS NULL AND http_referer IN ('https://www.findit.example', 'https://www.searchly.example') THEN 'organic_search'
    WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
    WHEN utm_campaign = 'brand' THEN 'paid_brand'
    WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
    WHEN utm_source = 'chatterbox' THEN 'paid_social'
  END AS channel_group
FROM website_sessions
