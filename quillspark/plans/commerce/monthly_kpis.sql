WITH cur AS (
    SELECT order_id, customer_id, order_ts, order_value_usd, fee_revenue_usd, status, ingested_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM purchases)
    WHERE rn = 1
), orders AS (SELECT * FROM cur WHERE status = 'completed')
SELECT strftime(order_ts, '%Y-%m') AS order_month,
       count(DISTINCT customer_id)::BIGINT AS active_customers,
       count(*)::BIGINT AS orders,
       sum(order_value_usd) AS gmv,
       coalesce(sum(fee_revenue_usd), 0) AS revenue,
       round(CAST(CAST(sum(order_value_usd) AS DECIMAL(30,6)) / count(*) AS DECIMAL(30,8)), 2)::DOUBLE AS avg_order_value,
       round(count(*) / count(DISTINCT customer_id), 3) AS orders_per_customer
FROM orders GROUP BY 1
