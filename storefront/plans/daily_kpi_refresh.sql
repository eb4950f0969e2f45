WITH days AS (
  SELECT CAST(created_at AS DATE) AS kpi_date, 1 AS s, user_id AS u, NULL AS p, NULL AS o, NULL AS r FROM website_sessions
  UNION ALL SELECT CAST(created_at AS DATE), NULL, NULL, website_pageview_id, NULL, NULL FROM website_pageviews
  UNION ALL SELECT CAST(created_at AS DATE), NULL, NULL, NULL, price_usd, NULL FROM web_orders
  UNION ALL SELECT CAST(created_at AS DATE), NULL, NULL, NULL, NULL, refund_amount_usd FROM order_item_refunds
)
SELECT kpi_date,
       count(s) AS sessions,
       count(DISTINCT u) AS visitors,
       count(DISTINCT p) AS pageviews,
       count(o) AS orders,
       CAST(coalesce(sum(o), 0) AS DECIMAL(22, 2)) AS revenue_usd,
       CAST(coalesce(sum(r), 0) AS DECIMAL(22, 2)) AS refunds_usd
FROM days
GROUP BY kpi_date
