WITH newest AS (
  SELECT greatest((SELECT max(created_at) FROM order_items), (SELECT max(created_at) FROM order_item_refunds))::DATE AS end_date
),
sold AS (
  SELECT i.order_item_id, i.product_id, i.created_at::DATE AS sale_date,
         greatest(min(r.created_at)::DATE - i.created_at::DATE, CASE WHEN count(r.order_item_id) > 0 THEN 0 END) AS delay
  FROM order_items i
  LEFT JOIN order_item_refunds r ON r.order_item_id = i.order_item_id
  GROUP BY i.order_item_id, i.product_id, i.created_at
),
delays AS (
  SELECT product_id, delay AS days, count(*) AS refunded_items FROM sold WHERE delay IS NOT NULL GROUP BY ALL
),
risk AS (
  SELECT d.product_id, d.days, d.refunded_items, count(*) AS items_at_risk
  FROM delays d
  JOIN sold s ON s.product_id = d.product_id AND (s.delay IS NULL OR s.delay >= d.days)
  CROSS JOIN newest
  WHERE end_date - s.sale_date >= d.days
  GROUP BY ALL
)
SELECT product_id, days::INT AS days, refunded_items, items_at_risk,
       100 * (1 - product(1 - refunded_items / items_at_risk) OVER (PARTITION BY product_id ORDER BY days)) AS refunded_pct
FROM risk
