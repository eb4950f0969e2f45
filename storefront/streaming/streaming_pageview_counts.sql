-- Distinct pageview ids per clock hour and page path.
SELECT CAST(date_trunc('hour', created_at) AS TIMESTAMP) AS window_start, pageview_url,
       CAST(count(DISTINCT website_pageview_id) AS BIGINT) AS pageviews
FROM website_pageviews GROUP BY 1, 2
