-- Sessions per source, campaign and referrer before 2012-04-12, busiest first.
SELECT utm_source, utm_campaign, http_referer,
       CAST(count(website_session_id) AS BIGINT) AS sessions
FROM website_sessions
WHERE created_at < TIMESTAMP '2012-04-12 00:00:00'
GROUP BY 1, 2, 3
ORDER BY sessions DESC
