-- Views of product 1 and 2 pages in (2013-01-06, 2013-04-10), copies included.
SELECT p.website_pageview_id, p.website_session_id, p.pageview_url AS product_page_seen,
       'product_' || CAST(pr.product_id AS VARCHAR) AS product_seen
FROM website_pageviews p JOIN products pr ON p.pageview_url = pr.page_url AND pr.product_id IN (1, 2)
WHERE p.created_at < TIMESTAMP '2013-04-10 00:00:00' AND p.created_at > TIMESTAMP '2013-01-06 00:00:00'
