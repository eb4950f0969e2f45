-- Per visitor in sessions or orders: visits, first and last visit, orders, revenue, refunds, net revenue.
WITH v AS (
  SELECT user_id, count(*) AS sessions, min(created_at) AS first_at, max(created_at) AS last_at
  FROM website_sessions GROUP BY 1
), o AS (
  SELECT user_id, count(*) AS orders, sum(price_usd) AS revenue FROM web_orders GROUP BY 1
), r AS (
  SELECT w.user_id, sum(f.refund_amount_usd) AS refunds
  FROM order_item_refunds f JOIN web_orders w ON w.order_id = f.order_id GROUP BY 1
)
SELECT coalesce(v.user_id, o.user_id) AS user_id,
  CAST(coalesce(v.sessions, 0) AS BIGINT) AS sessions, v.first_at AS first_session_at, v.last_at AS last_session_at,
  CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
  CAST(coalesce(o.revenue, 0) AS DECIMAL(22,2)) AS revenue_usd,
  CAST(coalesce(r.refunds, 0) AS DECIMAL(22,2)) AS refunds_usd,
  CAST(coalesce(o.revenue, 0) - coalesce(r.refunds, 0) AS DECIMAL(23,2)) AS net_revenue_usd
FROM v FULL JOIN o ON v.user_id = o.user_id
LEFT JOIN r ON r.user_id = coalesce(v.user_id, o.user_id)
