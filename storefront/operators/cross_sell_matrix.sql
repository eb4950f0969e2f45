-- Per primary product: orders, and orders also carrying each product as a non-primary item.
WITH p AS (
  SELECT order_id, min(product_id) AS primary_product_id FROM order_items WHERE is_primary_item = 1 GROUP BY 1
)
SELECT p.primary_product_id,
  CAST(count(DISTINCT p.order_id) AS BIGINT) AS orders,
  CAST(count(DISTINCT CASE WHEN i.is_primary_item = 0 AND i.product_id = 1 THEN p.order_id END) AS BIGINT) AS x_sell_p1,
  CAST(count(DISTINCT CASE WHEN i.is_primary_item = 0 AND i.product_id = 2 THEN p.order_id END) AS BIGINT) AS x_sell_p2,
  CAST(count(DISTINCT CASE WHEN i.is_primary_item = 0 AND i.product_id = 3 THEN p.order_id END) AS BIGINT) AS x_sell_p3,
  CAST(count(DISTINCT CASE WHEN i.is_primary_item = 0 AND i.product_id = 4 THEN p.order_id END) AS BIGINT) AS x_sell_p4
FROM p JOIN order_items i ON i.order_id = p.order_id
GROUP BY 1
