-- Distinct sessions and orders per month of session start before 2013-01-01.
SELECT CAST(year(s.created_at) AS INTEGER) AS year, CAST(month(s.created_at) AS INTEGER) AS month,
       CAST(count(DISTINCT s.website_session_id) AS BIGINT) AS sessions,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders
FROM website_sessions s LEFT JOIN web_orders o ON s.website_session_id = o.website_session_id
WHERE s.created_at < TIMESTAMP '2013-01-01 00:00:00'
GROUP BY 1, 2
