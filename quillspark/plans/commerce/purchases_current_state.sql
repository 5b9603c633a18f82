SELECT order_id, customer_id, order_ts, order_value_usd, fee_revenue_usd, status, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM purchases)
WHERE rn = 1
