-- Eleven defect counts of the exports, each with the row count of its table.
WITH pv AS (SELECT DISTINCT website_pageview_id, website_session_id, created_at FROM website_pageviews),
late AS (
  SELECT count(*) AS n FROM pv a
  WHERE a.created_at < (SELECT b.created_at FROM pv b WHERE b.website_session_id = a.website_session_id
                        AND b.website_pageview_id < a.website_pageview_id
                        ORDER BY b.website_pageview_id DESC LIMIT 1)
)
SELECT 'website_sessions' AS table_name, 'null_device_type' AS check_name,
  CAST((SELECT count(*) FROM website_sessions WHERE device_type IS NULL) AS BIGINT) AS failing_rows,
  CAST((SELECT count(*) FROM website_sessions) AS BIGINT) AS total_rows
UNION ALL SELECT 'website_sessions', 'tag_not_normal',
  (SELECT count(*) FROM website_sessions WHERE (utm_source IS NOT NULL AND utm_source <> lower(trim(utm_source)))
      OR (utm_campaign IS NOT NULL AND utm_campaign <> lower(trim(utm_campaign)))),
  (SELECT count(*) FROM website_sessions)
UNION ALL SELECT 'website_pageviews', 'duplicate_rows',
  (SELECT count(*) FROM website_pageviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM website_pageviews)),
  (SELECT count(*) FROM website_pageviews)
UNION ALL SELECT 'website_pageviews', 'null_url',
  (SELECT count(*) FROM website_pageviews WHERE pageview_url IS NULL), (SELECT count(*) FROM website_pageviews)
UNION ALL SELECT 'website_pageviews', 'orphan_session',
  (SELECT count(*) FROM website_pageviews p WHERE NOT EXISTS
     (SELECT 1 FROM website_sessions s WHERE s.website_session_id = p.website_session_id)),
  (SELECT count(*) FROM website_pageviews)
UNION ALL SELECT 'website_pageviews', 'late_rows', (SELECT n FROM late), (SELECT count(*) FROM website_pageviews)
UNION ALL SELECT 'web_orders', 'orphan_session',
  (SELECT count(*) FROM web_orders o WHERE NOT EXISTS
     (SELECT 1 FROM website_sessions s WHERE s.website_session_id = o.website_session_id)),
  (SELECT count(*) FROM web_orders)
UNION ALL SELECT 'web_orders', 'extra_session_orders',
  (SELECT count(*) - count(DISTINCT website_session_id) FROM web_orders), (SELECT count(*) FROM web_orders)
UNION ALL SELECT 'order_items', 'orphan_order',
  (SELECT count(*) FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM web_orders o WHERE o.order_id = i.order_id)),
  (SELECT count(*) FROM order_items)
UNION ALL SELECT 'order_item_refunds', 'orphan_item',
  (SELECT count(*) FROM order_item_refunds r WHERE NOT EXISTS
     (SELECT 1 FROM order_items i WHERE i.order_item_id = r.order_item_id)),
  (SELECT count(*) FROM order_item_refunds)
UNION ALL SELECT 'order_item_refunds', 'repeat_refunds',
  (SELECT count(*) - count(DISTINCT order_item_id) FROM order_item_refunds), (SELECT count(*) FROM order_item_refunds)
