WITH cur AS (
    SELECT order_id, customer_id, order_ts, order_value_usd, fee_revenue_usd, status, ingested_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM purchases)
    WHERE rn = 1
), orders AS (SELECT * FROM cur WHERE status = 'completed'),
per AS (SELECT customer_id, count(*) AS orders, sum(order_value_usd) AS gmv,
               coalesce(sum(fee_revenue_usd), 0) AS revenue FROM orders GROUP BY 1)
SELECT s.acquisition_channel, count(*)::BIGINT AS customers, sum(gmv) AS total_gmv, sum(revenue) AS total_revenue,
       avg(orders) AS mean_orders_per_customer, avg(gmv) AS mean_gmv_per_customer,
       avg(revenue) AS mean_revenue_per_customer
FROM per JOIN shoppers s USING (customer_id) GROUP BY 1
