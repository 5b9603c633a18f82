WITH cur AS (
    SELECT order_id, customer_id, order_ts, order_value_usd, fee_revenue_usd, status, ingested_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM purchases)
    WHERE rn = 1
), orders AS (SELECT * FROM cur WHERE status = 'completed'),
m AS (SELECT strftime(order_ts, '%Y-%m') AS order_month, coalesce(sum(fee_revenue_usd), 0) AS revenue
      FROM orders GROUP BY 1),
l AS (SELECT order_month, revenue, lag(revenue) OVER (ORDER BY order_month) AS prior_revenue,
             avg(revenue) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS trailing_3_mean FROM m)
SELECT order_month, revenue, prior_revenue,
       CASE WHEN prior_revenue <> 0 THEN 100.0 * (revenue - prior_revenue) / prior_revenue END AS growth_pct,
       trailing_3_mean
FROM l
