WITH cur AS (
    SELECT order_id, customer_id, order_ts, order_value_usd, fee_revenue_usd, status, ingested_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM purchases)
    WHERE rn = 1
), orders AS (SELECT * FROM cur WHERE status = 'completed'),
j AS (SELECT s.acquisition_channel, o.order_value_usd AS v FROM orders o JOIN shoppers s USING (customer_id)),
stats AS (SELECT acquisition_channel, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
                 quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.9) AS p90
          FROM j GROUP BY 1),
b AS (SELECT acquisition_channel, least(floor(least(v, 500) / 25), 19)::BIGINT AS bin, count(*) AS c
      FROM j WHERE least(v, 500) >= 0 GROUP BY 1, 2),
grid AS (SELECT acquisition_channel, g.bin FROM stats, range(0, 20) g(bin))
SELECT g.acquisition_channel, g.bin::BIGINT AS bin, coalesce(b.c, 0)::BIGINT AS count,
       s.mean, s.median, s.p25, s.p75, s.p90
FROM grid g JOIN stats s USING (acquisition_channel)
LEFT JOIN b ON b.acquisition_channel = g.acquisition_channel AND b.bin = g.bin
