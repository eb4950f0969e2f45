-- Sessions per clock hour of session start.
SELECT CAST(date_trunc('hour', created_at) AS TIMESTAMP) AS window_start,
       CAST(date_trunc('hour', created_at) + INTERVAL 1 HOUR AS TIMESTAMP) AS window_end,
       CAST(count(*) AS BIGINT) AS sessions
FROM website_sessions GROUP BY 1, 2
