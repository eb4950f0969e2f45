WITH tags AS (
  SELECT
    website_session_id,
    nullif(trim(lower(utm_source), ' '), '') AS utm_source,
    nullif(trim(lower(utm_campaign), ' '), '') AS utm_campaign,
    nullif(trim(lower(http_referer), ' '), '') AS referer
  FROM website_sessions
), hosts AS (
  SELECT *, nullif(regexp_extract(referer, '://([^/?#:]*)', 1), '') AS referer_host FROM tags
)
SELECT
  website_session_id, utm_source, utm_campaign, referer_host,
  CASE
    WHEN utm_source IS NULL AND referer_host IN ('www.findit.example', 'www.searchly.example') THEN 'organic_search'
    WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
    WHEN utm_campaign = 'brand' THEN 'paid_brand'
    WHEN utm_source IS NULL AND referer IS NULL THEN 'direct_type_in'
    WHEN utm_source = 'chatterbox' THEN 'paid_social'
  END AS channel_group
FROM hosts
