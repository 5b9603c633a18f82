WITH cur AS (
    SELECT order_id, customer_id, order_ts, order_value_usd, fee_revenue_usd, status, ingested_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM purchases)
    WHERE rn = 1
), orders AS (SELECT * FROM cur WHERE status = 'completed'),
d AS (SELECT customer_id, order_ts::DATE AS day, sum(order_value_usd) AS tot FROM orders GROUP BY 1, 2),
f AS (SELECT customer_id, min(day) AS first FROM d GROUP BY 1)
SELECT customer_id, (count(*) - 1)::BIGINT AS frequency, date_diff('day', min(day), max(day))::BIGINT AS recency_days,
       date_diff('day', min(day), DATE '2024-12-31')::BIGINT AS t_days,
       coalesce(avg(tot) FILTER (WHERE day > f.first), 0.0) AS monetary_value
FROM d JOIN f USING (customer_id) GROUP BY 1
