-- Orders, revenue and margin per order month and primary product, with the product's share of the month's orders.
WITH a AS (
  SELECT year(created_at) AS year, month(created_at) AS month, primary_product_id,
         count(order_id) AS n, sum(price_usd) AS rev, sum(price_usd - cogs_usd) AS margin
  FROM web_orders GROUP BY 1, 2, 3
), t AS (SELECT year, month, sum(n) AS total FROM a GROUP BY 1, 2)
SELECT CAST(a.year AS INTEGER) AS year, CAST(a.month AS INTEGER) AS month, a.primary_product_id,
  CAST(a.n AS BIGINT) AS orders, CAST(a.rev AS DECIMAL(22,2)) AS revenue, CAST(a.margin AS DECIMAL(23,2)) AS margin,
  CAST((2 * CAST(a.n AS HUGEINT) * 1000000 + t.total) // (2 * t.total) AS DOUBLE) / 10000 AS order_share_pct
FROM a JOIN t ON a.year = t.year AND a.month = t.month
