-- Per order: price, refund rows, distinct refunded items, refunded amount and net revenue.
SELECT o.order_id, o.price_usd,
  CAST(count(r.order_item_refund_id) AS BIGINT) AS refunds,
  CAST(count(DISTINCT r.order_item_id) AS BIGINT) AS refunded_items,
  CAST(coalesce(sum(r.refund_amount_usd), 0) AS DECIMAL(22,2)) AS refunded_usd,
  CAST(o.price_usd - coalesce(sum(r.refund_amount_usd), 0) AS DECIMAL(23,2)) AS net_revenue_usd
FROM web_orders o LEFT JOIN order_item_refunds r ON r.order_id = o.order_id
GROUP BY o.order_id, o.price_usd
