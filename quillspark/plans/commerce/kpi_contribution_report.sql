WITH cur AS (
    SELECT order_id, customer_id, order_ts, order_value_usd, fee_revenue_usd, status, ingested_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM purchases)
    WHERE rn = 1
), orders AS (SELECT * FROM cur WHERE status = 'completed'),
m AS (SELECT strftime(order_ts, '%Y-%m') AS order_month,
             year(min(order_ts)) * 12 + month(min(order_ts)) AS mi,
             sum(order_value_usd) AS gmv, count(DISTINCT customer_id)::DOUBLE AS c,
             count(*) / count(DISTINCT customer_id) AS f, sum(order_value_usd) / count(*) AS v
      FROM orders GROUP BY 1),
p AS (SELECT a.order_month AS from_month, b.order_month AS to_month, b.gmv - a.gmv AS d,
             ln(b.c / a.c) AS lc, ln(b.f / a.f) AS lf, ln(b.v / a.v) AS lv
      FROM m a JOIN m b ON b.mi = a.mi + 1),
q AS (SELECT *, lc + lf + lv AS s FROM p)
SELECT from_month, to_month, driver, CASE WHEN abs(s) < 1e-9 THEN d / 3 ELSE d * l / s END AS contribution
FROM (SELECT from_month, to_month, d, s, 'active_customers' AS driver, lc AS l FROM q
      UNION ALL SELECT from_month, to_month, d, s, 'orders_per_customer', lf FROM q
      UNION ALL SELECT from_month, to_month, d, s, 'avg_order_value', lv FROM q)
