WITH firsts AS (
  SELECT user_id, date_trunc('month', min(created_at)) AS cohort FROM website_sessions GROUP BY user_id
), visits AS (
  SELECT cohort, date_diff('month', cohort, created_at) AS since, user_id, website_session_id
  FROM website_sessions JOIN firsts USING (user_id)
), bought AS (
  SELECT cohort, since, count(*) AS orders, sum(price_usd) AS revenue
  FROM visits JOIN web_orders o ON o.website_session_id = visits.website_session_id
  GROUP BY cohort, since
), seen AS (
  SELECT cohort, since, count(DISTINCT user_id) AS visitors FROM visits GROUP BY cohort, since
)
SELECT
  seen.cohort::DATE AS cohort_month,
  seen.since::INT AS months_since,
  seen.visitors,
  round(100.0 * seen.visitors / start.visitors, 4) AS retention_pct,
  coalesce(orders, 0) AS orders,
  revenue::DECIMAL(22,2) AS revenue_usd
FROM seen
JOIN seen AS start ON start.cohort = seen.cohort AND start.since = 0
LEFT JOIN bought ON bought.cohort = seen.cohort AND bought.since = seen.since
