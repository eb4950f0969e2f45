WITH ids AS (
  SELECT order_id FROM web_orders UNION SELECT order_id FROM order_items UNION SELECT order_id FROM order_item_refunds
), checked AS (
  SELECT
    ids.order_id,
    (SELECT max(price_usd) FROM web_orders o WHERE o.order_id = ids.order_id) AS order_usd,
    (SELECT max(items_purchased) FROM web_orders o WHERE o.order_id = ids.order_id) AS promised,
    coalesce((SELECT sum(price_usd) FROM order_items i WHERE i.order_id = ids.order_id), 0) AS items_usd,
    (SELECT count(*) FROM order_items i WHERE i.order_id = ids.order_id) AS n_items,
    coalesce((SELECT sum(refund_amount_usd) FROM order_item_refunds r WHERE r.order_id = ids.order_id), 0) AS refunded_usd,
    coalesce((
      SELECT sum(greatest(paid_back - coalesce(price, 0), 0)) FROM (
        SELECT r.order_id, sum(refund_amount_usd) AS paid_back, max(i.price_usd) AS price
        FROM order_item_refunds r LEFT JOIN order_items i USING (order_item_id)
        GROUP BY r.order_id, r.order_item_id
      ) per_item WHERE per_item.order_id = ids.order_id
    ), 0) AS over_refunded_usd
  FROM ids
)
SELECT
  order_id,
  order_usd,
  items_usd::DECIMAL(22,2) AS items_usd,
  refunded_usd::DECIMAL(22,2) AS refunded_usd,
  order_usd IS NULL AS order_missing,
  order_usd IS NOT NULL AND (items_usd <> order_usd OR n_items <> promised) AS items_differ,
  over_refunded_usd::DECIMAL(23,2) AS over_refunded_usd
FROM checked
WHERE order_usd IS NULL OR items_usd <> order_usd OR n_items <> promised OR over_refunded_usd > 0
