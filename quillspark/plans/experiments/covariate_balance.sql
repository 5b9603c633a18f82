WITH l AS (SELECT 'tenure_days' AS covariate, arm, tenure_days::DOUBLE AS v FROM experiment_users
           UNION ALL SELECT 'sessions_pre_30d', arm, sessions_pre_30d::DOUBLE FROM experiment_users
           UNION ALL SELECT 'revenue_pre_30d_usd', arm, revenue_pre_30d_usd FROM experiment_users)
SELECT covariate, arm, count(v)::BIGINT AS users, avg(v) AS mean, stddev_samp(v) AS std,
       count(*) FILTER (WHERE v IS NULL) / count(*) AS null_share
FROM l GROUP BY 1, 2
