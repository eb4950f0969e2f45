-- Monthly paid nonbrand sessions and paid brand, direct type-in and organic search sessions, each also as a percentage of nonbrand.
WITH c AS (
  SELECT created_at, CASE
    WHEN utm_source IS NULL AND http_referer IN ('https://www.findit.example', 'https://www.searchly.example') THEN 'organic_search'
    WHEN utm_campaign = 'nonbrand' THEN 'paid_nonbrand'
    WHEN utm_campaign = 'brand' THEN 'paid_brand'
    WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in'
    WHEN utm_source = 'chatterbox' THEN 'paid_social'
  END AS channel_group
  FROM website_sessions
), a AS (
  SELECT year(created_at) AS year, month(created_at) AS month,
    count(CASE WHEN channel_group = 'paid_nonbrand' THEN 1 END) AS nb,
    count(CASE WHEN channel_group = 'paid_brand' THEN 1 END) AS br,
    count(CASE WHEN channel_group = 'direct_type_in' THEN 1 END) AS di,
    count(CASE WHEN channel_group = 'organic_search' THEN 1 END) AS og
  FROM c GROUP BY 1, 2
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(nb AS BIGINT) AS nonbrand_sessions,
  CAST(br AS BIGINT) AS brand_sessions,
  CASE WHEN nb = 0 THEN NULL ELSE CAST((2 * CAST(br AS HUGEINT) * 1000000 + nb) // (2 * nb) AS DOUBLE) / 10000 END AS brand_pct_of_nonbrand,
  CAST(di AS BIGINT) AS direct_sessions,
  CASE WHEN nb = 0 THEN NULL ELSE CAST((2 * CAST(di AS HUGEINT) * 1000000 + nb) // (2 * nb) AS DOUBLE) / 10000 END AS direct_pct_of_nonbrand,
  CAST(og AS BIGINT) AS organic_sessions,
  CASE WHEN nb = 0 THEN NULL ELSE CAST((2 * CAST(og AS HUGEINT) * 1000000 + nb) // (2 * nb) AS DOUBLE) / 10000 END AS organic_pct_of_nonbrand
FROM a
