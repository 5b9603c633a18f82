WITH p AS (SELECT *, n_on_time / n_customers AS y FROM (SELECT DISTINCT ON (region_id, day) * FROM rollout_panel)
           WHERE n_on_time IS NOT NULL AND n_customers > 0),
c AS (SELECT avg(y) FILTER (WHERE rollout_group <> 'treated' AND NOT post_rollout) AS control_pre,
             avg(y) FILTER (WHERE rollout_group <> 'treated' AND post_rollout) AS control_post,
             avg(y) FILTER (WHERE rollout_group = 'treated' AND NOT post_rollout) AS treated_pre,
             avg(y) FILTER (WHERE rollout_group = 'treated' AND post_rollout) AS treated_post FROM p)
SELECT *, (treated_post - treated_pre) - (control_post - control_pre) AS did FROM c
