WITH e AS (SELECT DISTINCT * FROM usage_events),
c AS (SELECT e.* FROM e JOIN subscribers s USING (customer_id) WHERE e.event_date <= s.decision_date),
f AS (SELECT customer_id, avg(logins) AS lm, sum(logins) AS ls, sum(support_tickets_opened) AS ts,
             count(feature_usage_score) AS uc, avg(feature_usage_score) AS um FROM c GROUP BY 1),
m AS (SELECT s.customer_id, coalesce(lm, 0)::DOUBLE AS logins_mean, coalesce(ls, 0)::BIGINT AS logins_sum,
             coalesce(ts, 0)::BIGINT AS tickets_sum, coalesce(uc, 0)::BIGINT AS usage_score_count,
             coalesce(um, 0)::DOUBLE AS usage_score_mean, (s.plan_tier = 'basic')::BIGINT AS plan_basic,
             (s.plan_tier = 'plus')::BIGINT AS plan_plus, (s.plan_tier = 'pro')::BIGINT AS plan_pro,
             s.churned_next_30d::BIGINT AS target_churn
      FROM subscribers s LEFT JOIN f USING (customer_id)),
cr AS (SELECT 'logins_mean' AS feature, coalesce(abs(corr(logins_mean, target_churn)), 0) AS a FROM m
      UNION ALL SELECT 'logins_sum', coalesce(abs(corr(logins_sum, target_churn)), 0) FROM m
      UNION ALL SELECT 'tickets_sum', coalesce(abs(corr(tickets_sum, target_churn)), 0) FROM m
      UNION ALL SELECT 'usage_score_count', coalesce(abs(corr(usage_score_count, target_churn)), 0) FROM m
      UNION ALL SELECT 'usage_score_mean', coalesce(abs(corr(usage_score_mean, target_churn)), 0) FROM m
      UNION ALL SELECT 'plan_basic', coalesce(abs(corr(plan_basic, target_churn)), 0) FROM m
      UNION ALL SELECT 'plan_plus', coalesce(abs(corr(plan_plus, target_churn)), 0) FROM m
      UNION ALL SELECT 'plan_pro', coalesce(abs(corr(plan_pro, target_churn)), 0) FROM m),
r AS (SELECT feature, row_number() OVER (ORDER BY CASE WHEN isnan(a) THEN 0 ELSE a END DESC, feature)::BIGINT AS rank,
             CASE WHEN isnan(a) THEN 0 ELSE a END AS abs_corr FROM cr)
SELECT * FROM r WHERE rank <= 5
