-- Sessions of findit / nonbrand per Sunday-first week before 2012-05-10.
SELECT CAST(year(created_at) AS INTEGER) AS year,
       CAST(strftime(created_at, '%U') AS INTEGER) AS week,
       min(CAST(created_at AS DATE)) AS start_of_week_date,
       CAST(count(website_session_id) AS BIGINT) AS sessions
FROM website_sessions
WHERE created_at < TIMESTAMP '2012-05-10 00:00:00' AND utm_source = 'findit' AND utm_campaign = 'nonbrand'
GROUP BY 1, 2
