-- Distinct sessions per date and hour in [2012-09-15, 2012-11-15], with weekday (Monday 0).
SELECT CAST(created_at AS DATE) AS date,
       CAST(isodow(created_at) - 1 AS INTEGER) AS wkday,
       CAST(hour(created_at) AS INTEGER) AS hr,
       CAST(count(DISTINCT website_session_id) AS BIGINT) AS sessions
FROM website_sessions
WHERE created_at BETWEEN TIMESTAMP '2012-09-15 00:00:00' AND TIMESTAMP '2012-11-15 00:00:00'
GROUP BY 1, 2, 3
