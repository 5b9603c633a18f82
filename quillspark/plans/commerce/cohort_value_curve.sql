WITH cur AS (
    SELECT order_id, customer_id, order_ts, order_value_usd, fee_revenue_usd, status, ingested_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM purchases)
    WHERE rn = 1
), orders AS (SELECT * FROM cur WHERE status = 'completed'),
cust AS (SELECT customer_id, acquired_at, strftime(acquired_at, '%Y-%m') AS cohort_month,
                year(acquired_at) * 12 + month(acquired_at) AS cm FROM shoppers),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cust GROUP BY 1),
act AS (
    SELECT c.cohort_month, year(o.order_ts) * 12 + month(o.order_ts) - c.cm AS age,
           coalesce(sum(o.fee_revenue_usd), 0) AS revenue
    FROM orders o JOIN cust c ON c.customer_id = o.customer_id
    WHERE o.order_ts >= c.acquired_at GROUP BY 1, 2),
ret AS (SELECT cohort_month, age, round(CAST(CAST(revenue AS DECIMAL(30,6)) / cohort_size AS DECIMAL(30,8)), 2)::DOUBLE AS rpa FROM act JOIN sizes USING (cohort_month)),
kept AS (SELECT cohort_month FROM ret GROUP BY 1 HAVING max(age) >= 11),
grid AS (SELECT k.cohort_month, g.age FROM kept k, range(0, 12) g(age)),
curve AS (SELECT g.age::BIGINT AS age, avg(coalesce(r.rpa, 0.0)) AS mean_revenue_per_acquired
          FROM grid g LEFT JOIN ret r ON r.cohort_month = g.cohort_month AND r.age = g.age GROUP BY 1)
SELECT age, mean_revenue_per_acquired,
       sum(mean_revenue_per_acquired) OVER (ORDER BY age ROWS UNBOUNDED PRECEDING) AS cumulative_revenue_per_acquired
FROM curve
