-- Monthly items, revenue, cost, margin, refunds and net margin per product.
WITH r AS (
  SELECT order_item_id, sum(refund_amount_usd) AS amount FROM order_item_refunds GROUP BY 1
), a AS (
  SELECT year(i.created_at) AS year, month(i.created_at) AS month, i.product_id,
         count(*) AS items_sold, sum(i.price_usd) AS revenue_usd, sum(i.cogs_usd) AS cogs_usd,
         count(r.order_item_id) AS refunded_items, coalesce(sum(r.amount), 0) AS refunds_usd
  FROM order_items i LEFT JOIN r ON i.order_item_id = r.order_item_id
  GROUP BY 1, 2, 3
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, product_id,
  CAST(items_sold AS BIGINT) AS items_sold, CAST(revenue_usd AS DECIMAL(22,2)) AS revenue_usd,
  CAST(cogs_usd AS DECIMAL(22,2)) AS cogs_usd, CAST(revenue_usd - cogs_usd AS DECIMAL(23,2)) AS margin_usd,
  CAST(refunded_items AS BIGINT) AS refunded_items, CAST(refunds_usd AS DECIMAL(22,2)) AS refunds_usd,
  CAST(revenue_usd - cogs_usd - refunds_usd AS DECIMAL(24,2)) AS net_margin_usd
FROM a
