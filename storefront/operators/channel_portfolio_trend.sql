-- Sessions per Sunday-first week, source and device type.
SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(strftime(created_at, '%U') AS INTEGER) AS week,
       min(CAST(created_at AS DATE)) AS week_start, utm_source, device_type,
       CAST(count(website_session_id) AS BIGINT) AS sessions
FROM website_sessions
GROUP BY year(created_at), strftime(created_at, '%U'), utm_source, device_type
