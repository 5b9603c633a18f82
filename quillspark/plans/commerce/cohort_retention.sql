WITH cur AS (
    SELECT order_id, customer_id, order_ts, order_value_usd, fee_revenue_usd, status, ingested_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM purchases)
    WHERE rn = 1
), orders AS (SELECT * FROM cur WHERE status = 'completed'),
cust AS (SELECT customer_id, acquired_at, strftime(acquired_at, '%Y-%m') AS cohort_month,
                year(acquired_at) * 12 + month(acquired_at) AS cm FROM shoppers),
sizes AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM cust GROUP BY 1),
act AS (
    SELECT c.cohort_month, (year(o.order_ts) * 12 + month(o.order_ts) - c.cm)::BIGINT AS age,
           count(DISTINCT o.customer_id)::BIGINT AS active_customers,
           coalesce(sum(o.fee_revenue_usd), 0) AS revenue
    FROM orders o JOIN cust c ON c.customer_id = o.customer_id
    WHERE o.order_ts >= c.acquired_at
    GROUP BY 1, 2)
SELECT a.cohort_month, a.age, s.cohort_size, a.active_customers,
       round(a.active_customers / s.cohort_size, 4) AS retention_rate, a.revenue,
       round(CAST(CAST(a.revenue AS DECIMAL(30,6)) / s.cohort_size AS DECIMAL(30,8)), 2)::DOUBLE AS revenue_per_acquired
FROM act a JOIN sizes s USING (cohort_month)
