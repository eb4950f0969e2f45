-- Per month of refund and product: refunds, full and partial refunds, refunded and kept amounts.
SELECT CAST(year(r.created_at) AS INTEGER) AS year, CAST(month(r.created_at) AS INTEGER) AS month, i.product_id,
  CAST(count(*) AS BIGINT) AS refunds,
  CAST(count(CASE WHEN r.refund_amount_usd >= i.price_usd THEN 1 END) AS BIGINT) AS full_refunds,
  CAST(count(CASE WHEN r.refund_amount_usd < i.price_usd THEN 1 END) AS BIGINT) AS partial_refunds,
  CAST(sum(r.refund_amount_usd) AS DECIMAL(22,2)) AS refunded_usd,
  CAST(sum(CASE WHEN r.refund_amount_usd < i.price_usd THEN i.price_usd - r.refund_amount_usd END) AS DECIMAL(22,2)) AS kept_on_partial_usd
FROM order_item_refunds r JOIN order_items i ON i.order_item_id = r.order_item_id
GROUP BY 1, 2, 3
