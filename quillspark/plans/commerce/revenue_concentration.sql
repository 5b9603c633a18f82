WITH cur AS (
    SELECT order_id, customer_id, order_ts, order_value_usd, fee_revenue_usd, status, ingested_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM purchases)
    WHERE rn = 1
), orders AS (SELECT * FROM cur WHERE status = 'completed'),
per AS (SELECT o.customer_id, round(coalesce(sum(o.fee_revenue_usd), 0), 6) AS revenue FROM orders o GROUP BY 1),
c AS (SELECT strftime(s.acquired_at, '%Y-%m') AS cohort_month, p.revenue
      FROM per p JOIN shoppers s USING (customer_id)),
r AS (SELECT cohort_month, revenue,
             dense_rank() OVER (PARTITION BY cohort_month ORDER BY revenue DESC) AS dr,
             count(*) OVER (PARTITION BY cohort_month) AS n FROM c)
SELECT cohort_month, any_value(n)::BIGINT AS n,
       count(*) FILTER (WHERE dr <= greatest(1, round(0.05 * n)))::BIGINT AS top_customers,
       sum(revenue) AS cohort_revenue,
       coalesce(sum(revenue) FILTER (WHERE dr <= greatest(1, round(0.05 * n))), 0) AS top_revenue,
       CASE WHEN sum(revenue) <> 0 THEN
            coalesce(sum(revenue) FILTER (WHERE dr <= greatest(1, round(0.05 * n))), 0) / sum(revenue) END AS top_share
FROM r GROUP BY 1
