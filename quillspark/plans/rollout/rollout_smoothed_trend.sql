WITH p AS (SELECT *, n_on_time / n_customers AS y FROM (SELECT DISTINCT ON (region_id, day) * FROM rollout_panel)
           WHERE n_on_time IS NOT NULL AND n_customers > 0),
d AS (SELECT rollout_group, day, avg(y) AS mean_rate FROM p GROUP BY 1, 2)
SELECT rollout_group, day, mean_rate,
       avg(mean_rate) OVER (PARTITION BY rollout_group ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS smoothed
FROM d
