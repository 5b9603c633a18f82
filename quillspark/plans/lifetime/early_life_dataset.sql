WITH cur AS (
    SELECT order_id, customer_id, order_ts, order_value_usd, fee_revenue_usd, status, ingested_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM purchases)
    WHERE rn = 1
), orders AS (SELECT * FROM cur WHERE status = 'completed'),
c AS (SELECT customer_id, acquired_at, acquisition_channel FROM shoppers WHERE acquired_at::DATE <= DATE '2023-12-31'),
o AS (SELECT o.customer_id, o.order_id, o.order_ts, o.order_value_usd,
             floor((epoch_us(o.order_ts) - epoch_us(c.acquired_at)) / 86400000000)::BIGINT AS days
      FROM orders o JOIN c USING (customer_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) AS rn FROM o),
a AS (SELECT customer_id, count(*) FILTER (WHERE days <= 30) AS early_orders,
             coalesce(sum(order_value_usd) FILTER (WHERE days <= 30), 0.0) AS early_gmv,
             max(days) FILTER (WHERE rn = 2) AS second_days,
             coalesce(sum(order_value_usd) FILTER (WHERE days < 365), 0.0) AS gmv_12m FROM r GROUP BY 1)
SELECT c.customer_id, c.acquisition_channel, coalesce(a.early_orders, 0)::BIGINT AS early_orders,
       coalesce(a.early_gmv, 0.0) AS early_gmv, coalesce(a.second_days, 999)::BIGINT AS days_to_second_order,
       (CASE WHEN a.second_days <= 30 THEN 1 ELSE 0 END)::BIGINT AS reordered, coalesce(a.gmv_12m, 0.0) AS gmv_12m
FROM c LEFT JOIN a USING (customer_id)
