-- Per export: rows read, exact duplicates dropped, rows quarantined and clean rows written.
WITH d_pv AS (SELECT DISTINCT * FROM website_pageviews),
d_o AS (SELECT DISTINCT * FROM web_orders),
d_i AS (SELECT DISTINCT * FROM order_items),
d_r AS (SELECT DISTINCT * FROM order_item_refunds),
q AS (
  SELECT 'website_pageviews' AS t, count(*) AS n FROM d_pv
   WHERE pageview_url IS NULL
      OR website_session_id NOT IN (SELECT website_session_id FROM website_sessions)
  UNION ALL SELECT 'web_orders', count(*) FROM d_o
   WHERE website_session_id NOT IN (SELECT website_session_id FROM website_sessions)
  UNION ALL SELECT 'order_items', count(*) FROM d_i WHERE order_id NOT IN (SELECT order_id FROM web_orders)
  UNION ALL SELECT 'order_item_refunds', count(*) FROM d_r
   WHERE order_item_id NOT IN (SELECT order_item_id FROM order_items)
  UNION ALL SELECT 'website_sessions', 0 UNION ALL SELECT 'products', 0
), c AS (
  SELECT 'website_sessions' AS t, (SELECT count(*) FROM website_sessions) AS r,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM website_sessions)) AS d
  UNION ALL SELECT 'website_pageviews', (SELECT count(*) FROM website_pageviews), (SELECT count(*) FROM d_pv)
  UNION ALL SELECT 'web_orders', (SELECT count(*) FROM web_orders), (SELECT count(*) FROM d_o)
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM d_i)
  UNION ALL SELECT 'order_item_refunds', (SELECT count(*) FROM order_item_refunds), (SELECT count(*) FROM d_r)
  UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
)
SELECT c.t AS table_name, CAST(c.r AS BIGINT) AS rows_read, CAST(c.r - c.d AS BIGINT) AS duplicates_dropped,
       CAST(q.n AS BIGINT) AS rows_quarantined, CAST(c.d - q.n AS BIGINT) AS rows_written
FROM c JOIN q ON q.t = c.t
