WITH cur AS (
    SELECT order_id, customer_id, order_ts, order_value_usd, fee_revenue_usd, status, ingested_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM purchases)
    WHERE rn = 1
), orders AS (SELECT * FROM cur WHERE status = 'completed'),
j AS (SELECT strftime(o.order_ts, '%Y-%m') AS order_month, s.acquisition_channel, o.*
      FROM orders o JOIN shoppers s USING (customer_id)),
g AS (SELECT order_month, acquisition_channel, sum(order_value_usd) AS gmv,
             coalesce(sum(fee_revenue_usd), 0) AS revenue, count(DISTINCT customer_id)::DOUBLE AS active_customers,
             count(*)::DOUBLE AS orders FROM j GROUP BY 1, 2)
SELECT order_month, acquisition_channel, metric, value FROM (
    SELECT order_month, acquisition_channel, 'gmv' AS metric, gmv AS value FROM g
    UNION ALL SELECT order_month, acquisition_channel, 'revenue', revenue FROM g
    UNION ALL SELECT order_month, acquisition_channel, 'active_customers', active_customers FROM g
    UNION ALL SELECT order_month, acquisition_channel, 'orders', orders FROM g
    UNION ALL SELECT order_month, acquisition_channel, 'orders_per_customer', orders / active_customers FROM g
    UNION ALL SELECT order_month, acquisition_channel, 'avg_order_value', gmv / orders FROM g)
